WITH children AS (
    SELECT 'payment.customer_id' AS link, customer_id AS id FROM payment
    UNION ALL SELECT 'payment.rental_id', rental_id FROM payment
    UNION ALL SELECT 'rental.inventory_id', inventory_id FROM rental
    UNION ALL SELECT 'inventory.film_id', film_id FROM inventory
    UNION ALL SELECT 'film_category.film_id', film_id FROM film_category
    UNION ALL SELECT 'film_category.category_id', category_id FROM film_category
), parents AS (
    SELECT 'payment.customer_id' AS link, customer_id AS id FROM rental_customer
    UNION ALL SELECT 'payment.rental_id', rental_id FROM rental
    UNION ALL SELECT 'rental.inventory_id', inventory_id FROM inventory
    UNION ALL SELECT 'inventory.film_id', film_id FROM film
    UNION ALL SELECT 'film_category.film_id', film_id FROM film
    UNION ALL SELECT 'film_category.category_id', category_id FROM category
), links AS (
    SELECT unnest([
        'payment.customer_id', 'payment.rental_id', 'rental.inventory_id',
        'inventory.film_id', 'film_category.film_id', 'film_category.category_id'
    ]) AS name
), uses AS (
    SELECT link, id, count(*) AS n FROM children WHERE id IS NOT NULL GROUP BY ALL
)
SELECT
    name AS link,
    (SELECT count(*) FROM children WHERE children.link = name) AS child_rows,
    (SELECT count(*) FROM children WHERE children.link = name AND id IS NULL) AS null_keys,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM uses ANTI JOIN parents USING (link, id) WHERE uses.link = name) AS orphan_rows,
    (SELECT count(*) FROM parents ANTI JOIN uses USING (link, id) WHERE parents.link = name) AS unused_parents,
    (SELECT coalesce(max(n), 0) FROM uses WHERE uses.link = name) AS max_rows_per_key
FROM links
