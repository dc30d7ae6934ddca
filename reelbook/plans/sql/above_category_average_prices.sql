SELECT category_id, film_id, title, rental_rate, avg(rental_rate) OVER same_category AS category_mean
FROM film_category
JOIN film USING (film_id)
JOIN category USING (category_id)
WINDOW same_category AS (PARTITION BY category_id)
QUALIFY rental_rate * count(rental_rate) OVER same_category > sum(rental_rate) OVER same_category
