SELECT
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
    total::DECIMAL(22, 2) AS total
FROM (SELECT customer_id, sum(amount) AS total FROM payment GROUP BY ALL)
JOIN rental_customer USING (customer_id)
QUALIFY total * count(total) OVER () > sum(total) OVER ()
