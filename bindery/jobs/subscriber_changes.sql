-- uses: profile_presence
SELECT
    export_date, profile_id,
    CASE WHEN NOT was_present THEN 'insert' WHEN NOT present THEN 'delete' ELSE 'update' END
        AS change,
    old_email, email AS new_email
FROM profile_presence
WHERE present <> was_present OR email IS DISTINCT FROM old_email
