SELECT title, rental_rate, length
FROM film_category
JOIN film USING (film_id)
JOIN category USING (category_id)
WHERE name = 'Comedy'
