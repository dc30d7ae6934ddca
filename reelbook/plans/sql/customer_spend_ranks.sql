SELECT
    customer_id, store_id, total,
    rank() OVER (ORDER BY total DESC) AS rnk,
    rank() OVER (PARTITION BY store_id ORDER BY total DESC) AS store_rnk,
    (1 + 10 * (rank() OVER (ORDER BY total DESC) - 1) // count(*) OVER ())::INT AS decile
FROM (SELECT customer_id, sum(amount)::DECIMAL(22, 2) AS total FROM payment GROUP BY customer_id)
JOIN rental_customer USING (customer_id)
WHERE total IS NOT NULL
