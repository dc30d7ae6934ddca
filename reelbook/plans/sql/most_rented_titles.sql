SELECT title, count(*) AS rentals
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
GROUP BY title
ORDER BY rentals DESC, title NULLS LAST
LIMIT 10
