SELECT
    sender, message_id, received,
    regexp_extract_all(body, '(?s)verification code: (.{0,6})', 1)[1] AS code
FROM mail_messages WHERE sender IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sender ORDER BY received DESC NULLS LAST, message_id DESC
) = 1
