-- Per report, a struct holds each column's longest value under the column's name.
WITH longest (report, lengths) AS (
    SELECT 'price_list', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($price_list)) AS m
    UNION ALL
    SELECT 'title_search', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($title_search)) AS m
    UNION ALL
    SELECT 'rating_counts', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($rating_counts)) AS m
    UNION ALL
    SELECT 'large_categories', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($large_categories)) AS m
    UNION ALL
    SELECT 'film_categories', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($film_categories)) AS m
    UNION ALL
    SELECT 'customer_contacts', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($customer_contacts)) AS m
    UNION ALL
    SELECT 'people_directory', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($people_directory)) AS m
    UNION ALL
    SELECT 'length_buckets', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($length_buckets)) AS m
    UNION ALL
    SELECT 'above_average_spenders', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($above_average_spenders)) AS m
    UNION ALL
    SELECT 'above_average_prices', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($above_average_prices)) AS m
    UNION ALL
    SELECT 'category_rental_ranks', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($category_rental_ranks)) AS m
    UNION ALL
    SELECT 'catalog_by_category', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($catalog_by_category)) AS m
    UNION ALL
    SELECT 'top_category_revenue', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($top_category_revenue)) AS m
    UNION ALL
    SELECT 'most_rented_titles', to_json(m) FROM (SELECT max(length(COLUMNS(*)::TEXT)) FROM ($most_rented_titles)) AS m
)
SELECT report, column_name, least(60, 2 + greatest(length(column_name), (lengths ->> column_name)::INT))::INT AS width
FROM (SELECT *, unnest(json_keys(lengths)) AS column_name FROM longest)
