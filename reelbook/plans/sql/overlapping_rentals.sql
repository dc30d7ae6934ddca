SELECT
    later.rental_id, later.inventory_id, count(*) AS blockers,
    first(earlier.rental_id ORDER BY earlier.rental_date, earlier.rental_id) AS first_blocker_id
FROM rental AS later
JOIN rental AS earlier ON earlier.inventory_id = later.inventory_id
WHERE (
        earlier.rental_date < later.rental_date
        OR (earlier.rental_date = later.rental_date AND earlier.rental_id < later.rental_id)
    )
    AND (earlier.return_date IS NULL OR earlier.return_date > later.rental_date)
GROUP BY later.rental_id, later.inventory_id
