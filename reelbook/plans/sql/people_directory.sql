SELECT DISTINCT first_name, last_name, 'actor' AS type FROM actor
UNION ALL
SELECT DISTINCT first_name, last_name, 'staff' FROM staff
