WITH original AS (
    SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM payment
), winners AS (
    SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date
    FROM ($payment_file_load)
    WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY payment_id)
), differing AS (
    SELECT * FROM winners EXCEPT SELECT * FROM original
)
SELECT *, CASE WHEN payment_id IN (SELECT payment_id FROM original) THEN 'updated' ELSE 'inserted' END AS action
FROM differing
UNION ALL
SELECT *, 'unchanged' FROM original ANTI JOIN differing USING (payment_id)
