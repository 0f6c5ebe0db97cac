SELECT nullif(profile_id, '') AS profile_id, nullif(email, '') AS email
FROM subscriber_rows
WHERE export_date = (SELECT max(export_date) FROM subscriber_rows)
    AND greatest(length(profile_id), length(email), 0) <= 255
