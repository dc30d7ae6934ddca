SELECT title AS "Film Title", rental_rate AS "Daily Price"
FROM film
ORDER BY title NULLS LAST, rental_rate NULLS LAST
LIMIT 5
