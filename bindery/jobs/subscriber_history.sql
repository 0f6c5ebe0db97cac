-- uses: profile_presence
SELECT
    profile_id, min(export_date) AS valid_from, arg_max_null(next_export, export_date) AS valid_to,
    email, count(*) AS n_exports
FROM (
    SELECT *, count(*) FILTER (NOT was_present OR email IS DISTINCT FROM old_email)
        OVER (PARTITION BY profile_id ORDER BY export_date) AS run
    FROM profile_presence WHERE present
)
GROUP BY profile_id, run, email
