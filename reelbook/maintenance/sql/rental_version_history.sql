WITH entries AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY rental_id ORDER BY change_id NULLS FIRST) AS valid_to
    FROM (SELECT * FROM rental UNION BY NAME SELECT * FROM rental_change)
)
SELECT
    rental_id, row_number() OVER (PARTITION BY rental_id ORDER BY change_id NULLS FIRST) AS version,
    inventory_id, customer_id, rental_date, return_date,
    changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM entries
WHERE op IS DISTINCT FROM 'delete'
