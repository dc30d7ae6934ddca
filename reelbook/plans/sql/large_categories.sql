SELECT name AS category, count(*) AS film_count
FROM film_category
JOIN category USING (category_id)
GROUP BY ALL
HAVING film_count > 65
