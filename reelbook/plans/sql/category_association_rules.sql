WITH held AS (
    SELECT DISTINCT customer_id, category_id
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film_category USING (film_id)
    WHERE customer_id IS NOT NULL
), conditions AS (
    SELECT *, count(*) OVER (PARTITION BY if_id, and_id) AS with_given
    FROM (
        SELECT customer_id, category_id AS if_id, NULL AS and_id FROM held
        UNION ALL
        SELECT customer_id, one.category_id, other.category_id
        FROM held AS one JOIN held AS other USING (customer_id)
        WHERE one.category_id < other.category_id
    )
), outcomes AS (
    SELECT
        customer_id, category_id AS then_id, count(*) OVER (PARTITION BY category_id) AS with_then,
        count(DISTINCT customer_id) OVER () AS everybody
    FROM held
)
SELECT
    if_id, and_id, then_id, count(*) AS customers, customers / with_given AS confidence,
    confidence * everybody / with_then AS lift
FROM conditions
JOIN outcomes USING (customer_id)
WHERE then_id <> if_id AND then_id IS DISTINCT FROM and_id
GROUP BY if_id, and_id, then_id, with_given, with_then, everybody
HAVING customers * 20 >= everybody AND customers * 2 >= with_given
