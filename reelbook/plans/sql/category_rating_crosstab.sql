WITH lent AS (
    SELECT category_id, rental_id, rating
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    JOIN film_category USING (film_id)
)
SELECT
    name AS category,
    count(rental_id) FILTER (rating = 'G') AS g,
    count(rental_id) FILTER (rating = 'PG') AS pg,
    count(rental_id) FILTER (rating = 'PG-13') AS pg_13,
    count(rental_id) FILTER (rating = 'R') AS r,
    count(rental_id) FILTER (rating = 'NC-17') AS nc_17,
    count(rental_id) FILTER (rating IS NULL OR rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) AS other,
    count(rental_id) AS total
FROM category
LEFT JOIN lent USING (category_id)
GROUP BY name
