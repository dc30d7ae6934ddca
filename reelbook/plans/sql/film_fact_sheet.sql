WITH lent AS (SELECT film_id, rental_id, rental_date FROM rental JOIN inventory USING (inventory_id))
SELECT
    film_id,
    title,
    (
        SELECT string_agg(DISTINCT name, '|' ORDER BY name)
        FROM film_category JOIN category USING (category_id)
        WHERE film_category.film_id = film.film_id
    ) AS categories,
    (SELECT count(*) FROM film_actor WHERE film_actor.film_id = film.film_id) AS cast_size,
    (SELECT count(*) FROM inventory WHERE inventory.film_id = film.film_id) AS copies,
    (SELECT count(*) FROM lent WHERE lent.film_id = film.film_id) AS rentals,
    (SELECT max(rental_date) FROM lent WHERE lent.film_id = film.film_id) AS last_rented,
    (
        SELECT sum(amount)::DECIMAL(22, 2) FROM payment JOIN lent USING (rental_id) WHERE lent.film_id = film.film_id
    ) AS revenue
FROM film
