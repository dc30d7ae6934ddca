SELECT film_id, title, description, rental_rate, length, rating
FROM film
