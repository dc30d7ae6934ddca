SELECT
    payment_id, date_trunc('month', payment_date)::DATE AS month, payment.customer_id,
    store_id, film_id, title, rating, amount
FROM payment
LEFT JOIN rental USING (rental_id)
LEFT JOIN inventory USING (inventory_id)
LEFT JOIN film USING (film_id)
