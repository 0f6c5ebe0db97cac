-- uses: serving_files, parsed_traffic_rows
SELECT
    date, asin,
    count(*) FILTER (version = 1) AS old_rows,
    count(*) FILTER (version > 1) AS new_rows,
    sum(total_gv_pct) FILTER (version = 1) AS old_share,
    sum(total_gv_pct) FILTER (version > 1) AS new_share
FROM serving_files JOIN parsed_traffic_rows USING (file_id)
WHERE n_versions > 1 AND version IN (1, n_versions)
GROUP BY date, asin
