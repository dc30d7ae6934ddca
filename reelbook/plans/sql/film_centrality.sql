WITH RECURSIVE pairs AS (
    SELECT DISTINCT 'customer ' || customer_id AS customer, 'film ' || film_id AS film, film_id
    FROM rental
    JOIN inventory USING (inventory_id)
    WHERE customer_id IS NOT NULL AND film_id IS NOT NULL
), arcs AS (
    SELECT *, count(*) OVER (PARTITION BY tail) AS degree, count(DISTINCT tail) OVER () AS n
    FROM (SELECT customer AS tail, film AS head FROM pairs UNION ALL SELECT film, customer FROM pairs)
), scores (iteration, node, score) AS (
    SELECT DISTINCT 0, tail, 1 / n FROM arcs
    UNION ALL
    SELECT iteration + 1, head, 0.15 / n + 0.85 * sum(score / degree)
    FROM scores
    JOIN arcs ON tail = node
    WHERE iteration < 10
    GROUP BY iteration, head, n
)
SELECT film_id, count(*) AS customers, score
FROM pairs
JOIN scores ON node = film AND iteration = 10
GROUP BY film_id, score
