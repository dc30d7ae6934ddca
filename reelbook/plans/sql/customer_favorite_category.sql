WITH lent AS (
    SELECT customer_id, rental_id, category_id, name
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film_category USING (film_id)
    JOIN category USING (category_id)
)
SELECT customer_id, category_id, name AS category, rentals, rentals / all_rentals AS share
FROM (SELECT customer_id, category_id, name, count(*) AS rentals FROM lent GROUP BY ALL)
JOIN (SELECT customer_id, count(DISTINCT rental_id) AS all_rentals FROM lent GROUP BY ALL) USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rentals DESC, category_id) = 1
