SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id
FROM (SELECT * FROM rental UNION ALL BY NAME SELECT * FROM rental_change)
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'delete'
