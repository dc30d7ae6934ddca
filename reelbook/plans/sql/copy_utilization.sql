WITH spans AS (
    SELECT inventory_id, greatest(rental_date, TIMESTAMP '2024-01-01') AS since,
        least(return_date, TIMESTAMP '2025-01-01') AS till
    FROM rental
    WHERE rental_date IS NOT NULL AND since < till
), steps AS (
    SELECT inventory_id, since AS instant, 1 AS step FROM spans
    UNION ALL
    SELECT inventory_id, till, -1 FROM spans
), stretches AS (
    SELECT inventory_id, step, sum(step) OVER in_time AS open_rentals,
        epoch_us(lead(instant) OVER in_time) - epoch_us(instant) AS micros
    FROM steps
    WINDOW in_time AS (PARTITION BY inventory_id ORDER BY instant)
)
SELECT inventory_id, store_id, film_id, count(*) FILTER (step = 1) AS rentals,
    coalesce(sum(micros) FILTER (open_rentals > 0), 0)::DOUBLE / 1000000 / 86400 AS days_out,
    days_out / 366 AS utilization
FROM inventory LEFT JOIN stretches USING (inventory_id)
GROUP BY inventory_id, store_id, film_id
