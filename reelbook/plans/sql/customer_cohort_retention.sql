WITH months AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort
    FROM (SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS month FROM rental)
    WHERE customer_id IS NOT NULL AND month IS NOT NULL
)
SELECT
    cohort, date_diff('month', cohort, month)::INT AS months_since, count(*) AS active, cohort_size,
    count(*) / cohort_size AS retention
FROM months
JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM months GROUP BY cohort) USING (cohort)
GROUP BY cohort, month, cohort_size
