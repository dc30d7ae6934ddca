WITH careers AS (
    SELECT
        actor_id,
        coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS actor_name,
        (SELECT count(*) FROM film_actor WHERE film_actor.actor_id = actor.actor_id) AS films,
        (
            SELECT count(*)
            FROM film_actor JOIN inventory USING (film_id) JOIN rental USING (inventory_id)
            WHERE film_actor.actor_id = actor.actor_id
        ) AS rentals
    FROM actor
)
SELECT *, rank() OVER (ORDER BY rentals DESC) AS rnk
FROM careers
