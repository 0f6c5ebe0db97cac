SELECT
    report_day, count(DISTINCT message_id) AS n_messages, min(received) AS first_received,
    (first_received::DATE - report_day)::INT AS delay_days
FROM (
    SELECT unnest(generate_series(DATE '2020-10-01', DATE '2021-01-19', INTERVAL 1 DAY))::DATE
        AS report_day
) LEFT JOIN (FROM mail_messages WHERE sender = 'marketing@publisher.example')
    ON contains(subject, 'FW: Featured Deal Results CSV (' || report_day || ')')
GROUP BY report_day
