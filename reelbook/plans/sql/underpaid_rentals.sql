SELECT
    rental_id, customer_id, rental_rate, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid,
    (rental_rate - paid)::DECIMAL(22, 2) AS shortfall
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
LEFT JOIN (SELECT DISTINCT payment_id, rental_id, amount FROM payment) USING (rental_id)
GROUP BY rental_id, customer_id, rental_rate
HAVING paid < rental_rate
