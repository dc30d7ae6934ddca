WITH monthly AS (
    SELECT category_id, date_trunc('month', payment_date)::DATE AS month, sum(amount)::DECIMAL(22, 2) AS revenue
    FROM payment
    JOIN rental USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN film_category USING (film_id)
    JOIN category USING (category_id)
    WHERE amount IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.category_id, this.month, this.revenue,
    (sum(this.revenue) OVER (PARTITION BY this.category_id ORDER BY this.month))::DECIMAL(22, 2) AS running_revenue,
    (this.revenue - earlier.revenue)::DECIMAL(22, 2) AS change,
    rank() OVER (PARTITION BY this.month ORDER BY this.revenue DESC) AS rnk
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.category_id = this.category_id AND earlier.month + INTERVAL 1 MONTH = this.month
