SELECT position, 'Exercise ' || position AS question, rows_returned, 'SUCCESS' AS status
FROM (
    SELECT 1, count(*) FROM ($price_list)
    UNION ALL SELECT 2, count(*) FROM ($title_search)
    UNION ALL SELECT 3, count(*) FROM ($rating_counts)
    UNION ALL SELECT 4, count(*) FROM ($large_categories)
    UNION ALL SELECT 5, count(*) FROM ($film_categories)
    UNION ALL SELECT 6, count(*) FROM ($customer_contacts)
    UNION ALL SELECT 7, count(*) FROM ($people_directory)
    UNION ALL SELECT 8, count(*) FROM ($length_buckets)
    UNION ALL SELECT 9, count(*) FROM ($above_average_spenders)
    UNION ALL SELECT 10, count(*) FROM ($above_average_prices)
    UNION ALL SELECT 11, count(*) FROM ($category_rental_ranks)
    UNION ALL SELECT 12, count(*) FROM ($catalog_by_category)
    UNION ALL SELECT 13, count(*) FROM ($top_category_revenue)
    UNION ALL SELECT 14, count(*) FROM ($most_rented_titles)
) AS counted (position, rows_returned)
