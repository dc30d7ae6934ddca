WITH docs AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(doc_id, 9223372036854775807) AS id, coalesce(text, '') AS text
    FROM documents
), lines AS (
    SELECT place, doc_id, id, md5(text) AS version,
           unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM docs
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(id) AS owner FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT (id, version)) >= 5
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (id <> owner) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (owner IS NULL OR id = owner), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY place, doc_id
