-- DuckDB maps each letter to one letter, so the sharp s is expanded first.
SELECT
    upper(replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), 'ß', 'SS')) AS customer_name,
    CASE WHEN email IS NOT NULL THEN split_part(email, '@', 2) END AS email_domain
FROM rental_customer
