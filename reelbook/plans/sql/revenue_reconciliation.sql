SELECT
    CASE
        WHEN rental.rental_id IS NULL THEN 'no_rental'
        WHEN inventory.inventory_id IS NULL THEN 'no_copy'
        WHEN links IS NULL THEN 'no_category'
        WHEN links = 1 THEN 'one_category'
        ELSE 'several_categories'
    END AS outcome,
    count(*) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid,
    coalesce(sum(amount * links), 0)::DECIMAL(22, 2) AS reported
FROM payment
LEFT JOIN rental ON rental.rental_id = payment.rental_id
LEFT JOIN inventory ON inventory.inventory_id = rental.inventory_id
LEFT JOIN (
    SELECT film_id, count(*) AS links FROM film_category JOIN category USING (category_id) GROUP BY film_id
) USING (film_id)
GROUP BY ALL
