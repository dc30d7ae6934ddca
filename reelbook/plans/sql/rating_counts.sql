SELECT rating, count(rating) AS film_count
FROM film
GROUP BY ALL
