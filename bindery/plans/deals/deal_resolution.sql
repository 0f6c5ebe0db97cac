-- uses: title_links
WITH cells AS (
    SELECT row_id, report_date, nullif(COLUMNS(* EXCLUDE (row_id, report_date)), '') FROM deal_rows
), lists AS (
    SELECT
        row_id, report_date, title,
        [campaign_id, title, author, featured_date, deal_cost] AS campaign,
        coalesce(string_split(regexp_replace(isbns, '[="]', '', 'g'), ','), [NULL]) AS isbns,
        coalesce(string_split(asins, ','), [NULL]) AS asins
    FROM cells
), pairs AS (
    SELECT row_id, report_date, title, campaign, i, a, isbns[i] AS isbn, asins[a] AS asin
    FROM lists, generate_series(1, len(isbns)) s (i), generate_series(1, len(asins)) t (a)
), after_isbn AS (
    SELECT pairs.*, primary_isbn13 AS book, if(book IS NULL, NULL, 1) AS tier
    FROM pairs LEFT JOIN (FROM pricing WHERE active = 1 AND primary_isbn13 <> '') p
        ON isbn IS NOT DISTINCT FROM p.isbn13
    QUALIFY row_number() OVER (PARTITION BY report_date, campaign, book ORDER BY row_id, i, a) = 1
), after_asin AS (
    FROM (
        FROM after_isbn WHERE book IS NOT NULL
        UNION ALL
        SELECT r.* REPLACE (nullif(l.primary_isbn13, '') AS book, 2 AS tier)
        FROM after_isbn r LEFT JOIN (SELECT DISTINCT asin, primary_isbn13 FROM title_links) l
            ON r.asin = nullif(l.asin, '')
        WHERE r.book IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY report_date, campaign, book ORDER BY row_id, i, a) = 1
), after_title AS (
    FROM after_asin WHERE book IS NOT NULL
    UNION ALL
    SELECT r.* REPLACE (p.primary_isbn13 AS book, 3 AS tier)
    FROM after_asin r LEFT JOIN pricing p ON r.title IS NOT DISTINCT FROM p.title
    WHERE r.book IS NULL
)
SELECT
    row_id, book AS isbn13, report_date,
    if(book IS NULL, 'none', ['isbn', 'asin', 'title'][min(tier)]) AS tier
FROM after_title GROUP BY row_id, book, report_date
