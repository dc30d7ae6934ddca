SELECT
    rental_id, customer_id, email, title, rental_date + to_days(rental_duration) AS due_at,
    (epoch_us(TIMESTAMP '2024-12-01') - epoch_us(due_at)) // 86400000000 AS days_overdue
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
LEFT JOIN rental_customer USING (customer_id)
WHERE due_at < TIMESTAMP '2024-12-01' AND (return_date IS NULL OR return_date > TIMESTAMP '2024-12-01')
