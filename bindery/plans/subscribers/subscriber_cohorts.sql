-- uses: profile_presence
WITH cohorts AS (
    SELECT
        profile_id, export_date AS first_export, signup_source,
        date_trunc('month', try_strptime(
            regexp_extract(signup_time, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
        ))::DATE AS signup_month
    FROM subscriber_rows
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY export_date, row_id) = 1
)
SELECT
    signup_month, signup_source, export_date, count(*) AS n_seen,
    count(*) FILTER (present) AS n_present, n_present / n_seen AS retention
FROM cohorts JOIN profile_presence USING (profile_id)
WHERE export_date >= first_export
GROUP BY signup_month, signup_source, export_date
