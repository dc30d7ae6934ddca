SELECT store_id, film_id, count(*) AS copies,
    count(*) FILTER (NOT EXISTS (
        SELECT 1 FROM rental
        WHERE rental.inventory_id = inventory.inventory_id
            AND rental_date <= '2024-12-01' AND (return_date IS NULL OR return_date > '2024-12-01')
    )) AS on_shelf
FROM inventory
GROUP BY store_id, film_id
