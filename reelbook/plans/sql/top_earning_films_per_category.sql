WITH earnings AS (
    SELECT film_id, sum(amount)::DECIMAL(22, 2) AS revenue
    FROM payment
    JOIN rental USING (rental_id)
    JOIN inventory USING (inventory_id)
    WHERE amount IS NOT NULL
    GROUP BY film_id
)
SELECT
    category_id, film_id, name AS category, title, revenue,
    rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS rnk
FROM earnings
JOIN film USING (film_id)
JOIN film_category USING (film_id)
JOIN category USING (category_id)
QUALIFY rnk <= 3
