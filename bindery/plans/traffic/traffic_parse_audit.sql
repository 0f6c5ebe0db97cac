WITH cells AS (
    UNPIVOT (SELECT file_id, coalesce(COLUMNS('gv|uv|conv'), '') FROM traffic_rows)
    ON COLUMNS(* EXCLUDE file_id) INTO NAME metric VALUE cell
), judged AS (
    SELECT
        *,
        regexp_full_match(
            replace(regexp_replace(cell, '[^0-9,.-]', ' ', 'g'), ',', ''), ' *-?(\d+\.?\d*|\.\d+) *'
        ) AS parsed,
        cell <> '' AND NOT parsed AS failed,
        count(*) OVER (PARTITION BY file_id, metric, cell) AS copies
    FROM cells
)
SELECT
    file_id, metric, count(*) FILTER (cell = '') AS n_null, count(*) FILTER (parsed) AS n_parsed,
    count(*) FILTER (failed) AS n_failed,
    count(*) FILTER (parsed AND regexp_matches(cell, '[(\x{2212}]')) AS n_doubtful,
    first(cell ORDER BY copies DESC, cell) FILTER (failed) AS top_failure
FROM judged GROUP BY file_id, metric
