SELECT
    film_id, title, count(inventory_id) AS copies,
    (count(inventory_id) * replacement_cost)::DECIMAL(22, 2) AS stock_value
FROM film
LEFT JOIN inventory USING (film_id)
WHERE NOT EXISTS (
    SELECT 1 FROM rental JOIN inventory AS lent USING (inventory_id) WHERE lent.film_id = film.film_id
)
GROUP BY film_id, title, replacement_cost
