WITH RECURSIVE roles AS (
    SELECT actor_id, film_id FROM film_actor SEMI JOIN actor USING (actor_id)
), reached (actor_id, distance) USING KEY (actor_id) AS (
    (SELECT actor_id, 0 FROM roles GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT far.actor_id, reached.distance + 1
    FROM reached
    JOIN roles AS near ON near.actor_id = reached.actor_id
    JOIN roles AS far ON far.film_id = near.film_id
    WHERE far.actor_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT actor_id, distance
FROM actor
LEFT JOIN reached USING (actor_id)
