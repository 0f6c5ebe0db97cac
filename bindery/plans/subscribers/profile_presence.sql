WITH addresses AS (
    SELECT profile_id, export_date, nullif(arg_min_null(email, row_id), '') AS email, true AS found
    FROM subscriber_rows WHERE profile_id <> '' GROUP BY profile_id, export_date
)
SELECT
    profile_id, export_date, email, found IS NOT NULL AS present,
    lag(email) OVER exports AS old_email,
    lag(found) OVER exports IS NOT NULL AS was_present,
    lead(export_date) OVER exports AS next_export
FROM (SELECT DISTINCT profile_id FROM addresses)
CROSS JOIN (SELECT DISTINCT export_date FROM subscriber_rows)
LEFT JOIN addresses USING (profile_id, export_date)
WINDOW exports AS (PARTITION BY profile_id ORDER BY export_date)
