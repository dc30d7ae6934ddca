WITH paid AS (
    SELECT amount, store_id, film_id FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
), per_film AS (
    SELECT film_id, count(*), sum(amount)::DECIMAL(22, 2) AS total FROM paid GROUP BY film_id
)
SELECT 'view' AS question, store_id AS group_id, count(*) AS payments, sum(amount)::DECIMAL(22, 2) AS total
FROM paid
GROUP BY store_id
UNION ALL SELECT 'materialized_view', * FROM per_film
UNION ALL SELECT 'temp_table', * FROM per_film WHERE total > 100
