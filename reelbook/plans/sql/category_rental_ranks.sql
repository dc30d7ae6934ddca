SELECT name AS category, title, rentals, rank() OVER (PARTITION BY category_id ORDER BY rentals DESC) AS rnk
FROM (SELECT film_id, count(*) AS rentals FROM rental JOIN inventory USING (inventory_id) GROUP BY ALL)
JOIN film USING (film_id)
JOIN film_category USING (film_id)
JOIN category USING (category_id)
