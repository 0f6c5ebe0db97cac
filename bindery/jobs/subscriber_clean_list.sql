SELECT
    translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS address,
    arg_min_null(profile_id, row_id) AS profile_id,
    count(*) AS n_rows,
    count(DISTINCT profile_id) AS n_profiles
FROM subscriber_rows
WHERE export_date = (SELECT max(export_date) FROM subscriber_rows)
    AND length(address) <= 255 AND NOT regexp_matches(address, '[ \t-\r]')
    AND len(string_split(address, '@')) = 2 AND address LIKE '_%@_%._%'
GROUP BY address
