WITH RECURSIVE contacts AS (
    SELECT customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM rental_customer
    WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM rental_customer
    WHERE length(digits) >= 7
), reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM rental_customer
    UNION
    SELECT reachable.customer_id, far.customer_id
    FROM reachable
    JOIN contacts AS near ON near.customer_id = reachable.other_id
    JOIN contacts AS far ON far.contact = near.contact
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
