-- uses: deal_values
WITH written AS (
    UNPIVOT (SELECT * EXCLUDE (report_date, isbns, asins) FROM deal_rows)
    ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE raw_value
), typed AS (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE row_id) IS NULL FROM deal_values)
    ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE lost
)
SELECT
    row_id, column_name, raw_value,
    CASE
        WHEN column_name IN ('title', 'author', 'category', 'state') THEN 'too_long'
        WHEN column_name LIKE '%date' THEN 'bad_date'
        ELSE 'bad_number'
    END AS reason
FROM written JOIN typed USING (row_id, column_name)
WHERE if(reason = 'too_long', length(raw_value) > 255, lost AND raw_value <> '')
