WITH judged AS (
    SELECT
        line_id,
        string_split(raw_line, ',') AS f,
        CASE
            WHEN raw_line IS NULL OR len(f) <> 6 THEN 'bad_shape'
            WHEN f[1] = 'payment_id' THEN 'header'
            WHEN NOT regexp_full_match(array_to_string(f[1:4], ','), '[0-9]{1,18}(,[0-9]{0,18}){3}') THEN 'bad_id'
            WHEN NOT regexp_full_match(f[5], '(-?[0-9]{1,10}\.[0-9]{2})?') THEN 'bad_amount'
            WHEN f[6] <> '' AND (
                length(f[6]) <> 19 OR f[6] < '0001' OR TRY_CAST(f[6] AS TIMESTAMP)::TEXT IS DISTINCT FROM f[6]
            ) THEN 'bad_date'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN f END AS usable
    FROM payment_import
)
SELECT
    line_id,
    status,
    nullif(usable[1], '')::BIGINT AS payment_id,
    nullif(usable[2], '')::BIGINT AS customer_id,
    nullif(usable[3], '')::BIGINT AS staff_id,
    nullif(usable[4], '')::BIGINT AS rental_id,
    nullif(usable[5], '')::DECIMAL(12, 2) AS amount,
    nullif(usable[6], '')::TIMESTAMP AS payment_date
FROM judged
