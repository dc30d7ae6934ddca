SELECT
    nullif(
        translate(trim(split_part(email, '@', 2), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
    ) AS domain,
    count(DISTINCT rental_customer.customer_id) AS customers,
    count(DISTINCT payment.customer_id) AS paying_customers,
    sum(amount)::DECIMAL(22, 2) AS revenue
FROM rental_customer
LEFT JOIN payment ON payment.customer_id = rental_customer.customer_id
GROUP BY ALL
