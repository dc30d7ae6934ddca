WITH lent AS (
    SELECT film_id, rental_date, return_date
    FROM rental
    JOIN inventory USING (inventory_id)
    WHERE rental_date IS NOT NULL AND (return_date IS NULL OR return_date > rental_date)
), levels AS (
    SELECT instants.film_id, instants.rental_date AS peak_at, count(*) AS peak_out
    FROM (SELECT DISTINCT film_id, rental_date FROM lent) AS instants
    JOIN lent
        ON lent.film_id = instants.film_id
        AND lent.rental_date <= instants.rental_date
        AND coalesce(lent.return_date, TIMESTAMP 'infinity') > instants.rental_date
    GROUP BY ALL
)
SELECT film_id, copies, peak_out, peak_at
FROM levels
JOIN (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id) USING (film_id)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY peak_out DESC, peak_at) = 1
