-- uses: serving_files, parsed_traffic_rows
SELECT date, r.* EXCLUDE (file_id)
FROM serving_files f JOIN parsed_traffic_rows r ON r.file_id = f.file_id
WHERE version = n_versions
