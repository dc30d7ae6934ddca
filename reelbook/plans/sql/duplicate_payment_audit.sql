WITH payments AS (
    SELECT payment_id, customer_id, rental_id, amount, payment_date, count(*) AS copies FROM payment GROUP BY ALL
), double_charges AS (
    SELECT payment_id, lag(payment_id) OVER same_charge AS duplicate_of
    FROM payments
    WHERE customer_id IS NOT NULL AND rental_id IS NOT NULL AND amount IS NOT NULL AND payment_date IS NOT NULL
    WINDOW same_charge AS (PARTITION BY customer_id, rental_id, amount ORDER BY payment_date, payment_id)
    QUALIFY payment_date <= lag(payment_date) OVER same_charge + INTERVAL 300 SECOND
)
SELECT payment_id, copies, duplicate_of, amount
FROM payments
LEFT JOIN double_charges USING (payment_id)
WHERE copies > 1 OR duplicate_of IS NOT NULL
