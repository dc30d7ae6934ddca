-- DuckDB maps each letter to one letter, so the sharp s is expanded first.
WITH people AS (
    SELECT first_name, last_name, 'actor' AS role FROM actor
    UNION ALL
    SELECT first_name, last_name, 'staff' FROM staff
    UNION ALL
    SELECT first_name, last_name, 'customer' FROM rental_customer
), cleaned AS (
    SELECT
        upper(replace(trim(first_name, ' '), 'ß', 'SS')) AS first_name,
        upper(replace(trim(last_name, ' '), 'ß', 'SS')) AS last_name,
        role
    FROM people
)
SELECT
    first_name, last_name,
    count(*) FILTER (role = 'actor') AS actors,
    count(*) FILTER (role = 'staff') AS staff_members,
    count(*) FILTER (role = 'customer') AS customers
FROM cleaned
WHERE first_name <> '' AND last_name <> ''
GROUP BY first_name, last_name
HAVING count(DISTINCT role) >= 2
