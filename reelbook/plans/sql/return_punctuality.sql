WITH returns AS (
    SELECT store_id, date_trunc('month', rental_date)::DATE AS month,
        (epoch_us(return_date) - epoch_us(rental_date + to_days(rental_duration))) / 86400000000 AS days_late
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE rental_date IS NOT NULL AND rental_duration IS NOT NULL
)
SELECT store_id, month, count(*) FILTER (days_late <= 0) AS on_time, count(*) FILTER (days_late > 0) AS late,
    count(*) FILTER (days_late IS NULL) AS not_back, avg(days_late) FILTER (days_late > 0) AS mean_days_late
FROM returns
GROUP BY store_id, month
