WITH lent AS (
    SELECT rental_id, film_id, category_id, name AS category
    FROM ($rental_change_merge)
    JOIN inventory USING (inventory_id)
    JOIN film_category USING (film_id)
    JOIN category USING (category_id)
)
SELECT category, sum(amount)::DECIMAL(22, 2) AS revenue, count(rentals) AS ranked_films,
       coalesce(sum(rentals), 0)::BIGINT AS rentals
FROM (
    SELECT category, amount FROM ($payment_file_upsert) JOIN lent USING (rental_id)
    UNION ALL BY NAME
    SELECT category, count(*) AS rentals FROM lent JOIN film USING (film_id) GROUP BY category, category_id, film_id
)
GROUP BY category
