SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id
FROM (FROM rental UNION ALL BY NAME FROM rental_change WHERE changed_at <= TIMESTAMP '2025-01-15')
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'delete'
