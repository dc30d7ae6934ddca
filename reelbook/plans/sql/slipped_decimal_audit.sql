WITH counts AS (
    SELECT amount, count(*) AS seen FROM payment WHERE amount <> 0 GROUP BY amount
)
SELECT DISTINCT payment_id, payment.amount::DECIMAL(22, 2) AS amount, meant.amount::DECIMAL(22, 2) AS likely_amount
FROM payment
JOIN counts AS paid ON paid.amount = payment.amount
JOIN counts AS meant ON meant.amount * 100 = payment.amount
WHERE paid.seen * 20 <= meant.seen
