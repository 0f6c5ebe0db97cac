-- uses: traffic_file_check
SELECT
    file_id, file_date AS date, landed_at, n_rows,
    row_number() OVER (PARTITION BY file_date ORDER BY landed_at, file_id) AS version,
    count(*) OVER (PARTITION BY file_date) AS n_versions
FROM traffic_file_check JOIN traffic_files USING (file_id)
WHERE verdict = 'accepted' AND day(file_date) = 1 AND year(file_date) BETWEEN 2018 AND 2020
