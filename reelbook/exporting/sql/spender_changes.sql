WITH old_run AS (
    SELECT customer_id, sum(amount)::DECIMAL(22, 2) AS old_total
    FROM payment
    JOIN rental_customer USING (customer_id)
    WHERE recorded_at < TIMESTAMP '2024-07-01'
    GROUP BY customer_id
    QUALIFY old_total * count(old_total) OVER () > sum(old_total) OVER ()
), new_run AS (
    SELECT customer_id, sum(amount)::DECIMAL(22, 2) AS new_total
    FROM payment
    JOIN rental_customer USING (customer_id)
    GROUP BY customer_id
    QUALIFY new_total * count(new_total) OVER () > sum(new_total) OVER ()
)
SELECT
    customer_id,
    CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old_total, new_total
FROM old_run
FULL JOIN new_run USING (customer_id)
WHERE old_total IS DISTINCT FROM new_total
