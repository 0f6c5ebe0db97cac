SELECT
    run_day, message_id, received, subject[-11:-2] AS subject_date, attachments[1] AS attachment,
    count(DISTINCT message_id) OVER (PARTITION BY run_day) AS n_matches
FROM (
    SELECT unnest(generate_series(DATE '2020-10-01', DATE '2021-01-20', INTERVAL 1 DAY))::DATE
        AS run_day
) JOIN mail_messages ON received::DATE BETWEEN run_day - 3 AND run_day
WHERE unread AND sender = 'marketing@publisher.example'
    AND contains(subject, 'FW: Featured Deal Results CSV (' || (run_day - 1) || ')')
QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY received, message_id) = 1
