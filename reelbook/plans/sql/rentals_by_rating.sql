SELECT rating, count(*) AS rentals, count(DISTINCT customer_id) AS customers
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
WHERE rental_date >= TIMESTAMP '2024-01-01' AND rental_date < TIMESTAMP '2024-07-01'
GROUP BY rating
