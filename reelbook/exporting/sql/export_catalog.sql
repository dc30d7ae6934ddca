SELECT
    row_number() OVER (ORDER BY name NULLS LAST, title NULLS LAST, rental_rate NULLS LAST, length NULLS LAST) AS row_no,
    name AS category, title, rental_rate, length
FROM film_category
JOIN film USING (film_id)
JOIN category USING (category_id)
