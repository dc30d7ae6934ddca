WITH rented AS (
    SELECT DISTINCT customer_id, film_id
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN rental_customer USING (customer_id)
    WHERE account_type = 'personal'
), together AS (
    SELECT one.film_id, other.film_id AS other_film_id, count(*) AS customers
    FROM rented AS one
    JOIN rented AS other ON other.customer_id = one.customer_id AND other.film_id <> one.film_id
    GROUP BY ALL
    HAVING customers >= 2
)
SELECT
    film_id, (row_number() OVER (PARTITION BY film_id ORDER BY customers DESC, other_film_id))::INT AS position,
    other_film_id, customers
FROM together
QUALIFY position <= 5
