WITH documents (table_name, document) AS (
    SELECT 'books', to_json(t) FROM books t
    UNION ALL SELECT 'pricing', to_json(t) FROM pricing t
    UNION ALL SELECT 'kep_titles', to_json(t) FROM kep_titles t
    UNION ALL SELECT 'retail_catalog', to_json(t) FROM retail_catalog t
    UNION ALL SELECT 'promo_rows', to_json(t) FROM promo_rows t
    UNION ALL SELECT 'traffic_rows', to_json(t) FROM traffic_rows t
    UNION ALL SELECT 'deal_rows', to_json(t) FROM deal_rows t
    UNION ALL SELECT 'subscriber_rows', to_json(t) FROM subscriber_rows t
), cells AS (
    SELECT
        table_name, unnest(json_keys(document)) AS column_name,
        unnest(json_extract_string(document, '$.*')) AS cell, true AS found
    FROM documents
), declared AS (
    SELECT table_name, column_name, (count(*) OVER (PARTITION BY table_name))::INT AS n_columns
    FROM information_schema.columns
    WHERE table_name IN (
        'books', 'pricing', 'kep_titles', 'retail_catalog', 'promo_rows', 'traffic_rows',
        'deal_rows', 'subscriber_rows'
    )
    QUALIFY data_type = 'VARCHAR'
)
SELECT
    table_name, column_name, count(found) AS n_rows, n_columns,
    count(found) - count(cell) AS n_null, count(*) FILTER (cell = '') AS n_empty,
    count(*) FILTER (cell IN ('nan', 'None')) AS n_sentinel, max(length(cell))::INT AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, n_columns
