WITH earnings AS (
    SELECT film_id, sum(amount)::DECIMAL(22, 2) AS revenue
    FROM payment
    JOIN rental USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    GROUP BY film_id
    HAVING revenue > 0
), accumulated AS (
    SELECT
        *, sum(revenue) OVER () AS total,
        (sum(revenue) OVER (ORDER BY revenue DESC, film_id))::DECIMAL(22, 2) AS running_revenue
    FROM earnings
)
SELECT
    film_id, revenue, running_revenue,
    CASE
        WHEN (running_revenue - revenue) * 100 < total * 80 THEN 'A'
        WHEN (running_revenue - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS tier
FROM accumulated
