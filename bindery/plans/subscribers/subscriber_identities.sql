WITH RECURSIVE uses AS (
    SELECT DISTINCT
        profile_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM subscriber_rows
    WHERE profile_id <> '' AND length(address) <= 255 AND NOT regexp_matches(address, '[ \t-\r]')
        AND len(string_split(address, '@')) = 2 AND address LIKE '_%@_%._%'
), arcs (a, b) AS (
    SELECT one.profile_id, other.profile_id
    FROM uses one JOIN uses other USING (address) WHERE one.profile_id <> other.profile_id
), reach (profile_id, other) AS (
    SELECT a, a FROM arcs
    UNION
    SELECT profile_id, b FROM reach JOIN arcs ON a = other
), newest AS (
    SELECT profile_id FROM subscriber_rows
    WHERE export_date = (SELECT max(export_date) FROM subscriber_rows) AND profile_id IS NOT NULL
)
SELECT
    profile_id, min(other) AS reader_id, count(*) AS n_profiles,
    profile_id IN (FROM newest) AS subscribed, bool_or(other IN (FROM newest)) AS still_mailed
FROM reach GROUP BY profile_id
