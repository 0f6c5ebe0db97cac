-- uses: serving_files, parsed_traffic_rows
WITH seen AS (
    FROM serving_files JOIN (VALUES (DATE '2020-07-20'), (DATE '2021-01-20')) runs (loaded_on)
        ON landed_at < loaded_on AND date < date_trunc('month', loaded_on)
    QUALIFY version = max(version) OVER (PARTITION BY date, loaded_on)
)
SELECT
    date, loaded_on, file_id, n_rows,
    (SELECT sum(total_gv_pct) FROM parsed_traffic_rows r WHERE r.file_id = seen.file_id) AS gv_share
FROM seen WHERE n_rows > 0
QUALIFY loaded_on = min(loaded_on) OVER (PARTITION BY date)
