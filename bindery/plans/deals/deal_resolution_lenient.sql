-- uses: asin_crosswalk
WITH asked (row_id, tier, item) AS (
    SELECT row_id, 1, unnest(string_split(regexp_replace(isbns, '[=" -]', '', 'g'), ','))
    FROM deal_rows
    UNION ALL SELECT row_id, 2, unnest(string_split(replace(asins, ' ', ''), ',')) FROM deal_rows
    UNION ALL SELECT row_id, 3, translate(
        trim(title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) FROM deal_rows
), known (tier, item, isbn13) AS (
    SELECT 1, isbn13, primary_isbn13 FROM pricing
    UNION ALL SELECT 2, asin, primary_isbn13 FROM asin_crosswalk
    UNION ALL SELECT 3, translate(
        trim(title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), primary_isbn13 FROM pricing
), found AS (
    SELECT DISTINCT row_id, isbn13, tier FROM asked JOIN known USING (tier, item)
    WHERE item <> '' AND isbn13 <> ''
    QUALIFY tier = min(tier) OVER (PARTITION BY row_id)
)
SELECT row_id, isbn13, coalesce(['isbn', 'asin', 'title'][tier], 'none') AS tier
FROM deal_rows LEFT JOIN found USING (row_id)
