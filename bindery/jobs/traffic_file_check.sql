WITH fields AS (
    SELECT *, regexp_extract(
        preamble, '^(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),){6}("(?:[^"]|"")*|[^,]*)', 1
    ) AS seventh
    FROM traffic_files
), periods AS (
    SELECT *, trim(replace(regexp_extract(seventh, '=([^-]*)-', 1), '[', ''), ' ') AS stated
    FROM fields
)
SELECT
    file_id,
    TRY_CAST(
        regexp_replace(file_name, '^.*_(\d{4})(\d\d)(\d\d)\.csv$|^.*$', '\1-\2-\3') AS DATE
    ) AS file_date,
    try_strptime(regexp_extract(stated, '^\d\d?/\d\d?/\d\d$'), '%m/%d/%y')::DATE AS stated_date,
    CASE
        WHEN file_date IS NULL THEN 'bad_name' WHEN stated_date IS NULL THEN 'bad_preamble'
        WHEN file_date <> stated_date THEN 'wrong_period' ELSE 'accepted'
    END AS verdict,
    (SELECT count(*) FROM traffic_rows r WHERE r.file_id = periods.file_id) AS n_rows
FROM periods
