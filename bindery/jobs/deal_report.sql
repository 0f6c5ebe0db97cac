-- uses: deal_resolution, deal_values, report_messages
SELECT DISTINCT
    isbn13, featured_date, deal_price_us,
    v.* EXCLUDE (row_id, report_date, featured_date, deal_price_us)
FROM deal_resolution r JOIN deal_values v ON r.row_id = v.row_id
WHERE v.report_date = DATE '2021-01-19'
    AND EXISTS (FROM report_messages WHERE run_day = DATE '2021-01-20')
    AND coalesce(length(isbn13), 0) <= 13
    AND greatest(length(title), length(author), length(category), length(state), 0) <= 255
