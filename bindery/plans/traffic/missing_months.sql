-- uses: serving_files
SELECT
    date, (row_number() OVER (ORDER BY date))::INT AS position, strftime(date, '%B %Y') AS label,
    strftime(date, 'traffic_%Y%m%d.csv') AS file_name, (DATE '2021-01-20' - date)::INT AS age_days
FROM (
    SELECT unnest(generate_series(DATE '2018-01-01', DATE '2020-12-01', INTERVAL 1 MONTH))::DATE
        AS date
)
WHERE date NOT IN (SELECT date FROM serving_files WHERE n_rows > 0)
