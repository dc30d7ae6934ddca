WITH cells AS (
    SELECT 'film' AS table_name, unnest(['film_id', 'title', 'rental_rate', 'length', 'rating']) AS column_name,
        unnest([film_id::TEXT, title, rental_rate::TEXT, length::TEXT, rating]) AS cell FROM film
    UNION ALL
    SELECT 'category', unnest(['category_id', 'name']), unnest([category_id::TEXT, name]) FROM category
    UNION ALL
    SELECT 'film_category', unnest(['film_id', 'category_id']), unnest([film_id, category_id])::TEXT FROM film_category
    UNION ALL
    SELECT 'inventory', unnest(['inventory_id', 'film_id']), unnest([inventory_id, film_id])::TEXT FROM inventory
    UNION ALL
    SELECT 'rental', unnest(['rental_id', 'inventory_id']), unnest([rental_id, inventory_id])::TEXT FROM rental
    UNION ALL
    SELECT 'payment', unnest(['customer_id', 'rental_id', 'amount']),
        unnest([customer_id::TEXT, rental_id::TEXT, amount::TEXT]) FROM payment
    UNION ALL
    SELECT 'rental_customer', unnest(['customer_id', 'first_name', 'last_name', 'email']),
        unnest([customer_id::TEXT, first_name, last_name, email]) FROM rental_customer
    UNION ALL
    SELECT 'actor', unnest(['first_name', 'last_name']), unnest([first_name, last_name]) FROM actor
    UNION ALL
    SELECT 'staff', unnest(['first_name', 'last_name']), unnest([first_name, last_name]) FROM staff
), profiled AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (
        VALUES
            ('film', ['film_id', 'title', 'rental_rate', 'length', 'rating']),
            ('category', ['category_id', 'name']),
            ('film_category', ['film_id', 'category_id']),
            ('inventory', ['inventory_id', 'film_id']),
            ('rental', ['rental_id', 'inventory_id']),
            ('payment', ['customer_id', 'rental_id', 'amount']),
            ('rental_customer', ['customer_id', 'first_name', 'last_name', 'email']),
            ('actor', ['first_name', 'last_name']),
            ('staff', ['first_name', 'last_name'])
    ) AS listed (table_name, names)
)
SELECT
    profiled.table_name, profiled.column_name, count(cells.table_name) AS row_count,
    count(cells.table_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM profiled
LEFT JOIN cells ON cells.table_name = profiled.table_name AND cells.column_name = profiled.column_name
GROUP BY ALL
