WITH daily AS (
    SELECT store_id, payment_date::DATE AS day, sum(amount) AS takings
    FROM payment
    JOIN staff USING (staff_id)
    WHERE store_id IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT store_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY store_id
)
SELECT
    store_id, day, coalesce(takings, 0)::DECIMAL(22, 2) AS revenue,
    (sum(coalesce(takings, 0)) OVER (PARTITION BY store_id ORDER BY day ROWS 6 PRECEDING))::DECIMAL(22, 2) AS revenue_7d
FROM calendar
LEFT JOIN daily USING (store_id, day)
