SELECT title, rental_rate
FROM film
QUALIFY rental_rate * count(rental_rate) OVER () > sum(rental_rate) OVER ()
