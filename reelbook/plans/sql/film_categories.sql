SELECT title, name AS category
FROM film_category
JOIN film USING (film_id)
JOIN category USING (category_id)
