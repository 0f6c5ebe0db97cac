-- uses: deal_resolution
SELECT
    report_date, tier, count(row_id) AS n_results, count(DISTINCT row_id) AS n_lines,
    count(DISTINCT isbn13) AS n_books, count(DISTINCT row_id) FILTER (n > 1) AS n_ambiguous
FROM (SELECT DISTINCT report_date, unnest(['isbn', 'asin', 'title', 'none']) AS tier FROM deal_rows)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY row_id, tier) AS n FROM deal_resolution)
    USING (report_date, tier)
GROUP BY report_date, tier
