SELECT title, length
FROM film
WHERE starts_with(title, 'A') AND length >= 60 AND length <= 120
