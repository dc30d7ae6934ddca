WITH sales AS (
    SELECT
        store_id, rating, payment.customer_id, amount,
        CASE WHEN length < 60 THEN 'short' WHEN length <= 120 THEN 'medium' WHEN length > 120 THEN 'long' END AS length_bucket
    FROM payment
    JOIN rental USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
)
SELECT
    grouping(store_id, rating, length_bucket)::INT AS rolled_up, store_id, rating, length_bucket,
    count(*) AS payments, count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(22, 2) AS revenue
FROM sales
GROUP BY CUBE (store_id, rating, length_bucket)
HAVING count(*) > 0
