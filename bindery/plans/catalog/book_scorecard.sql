-- uses: title_subjects, title_links, promo_grid, deal_report, book_monthly_traffic
SELECT
    book AS primary_isbn13,
    title,
    (SELECT count(DISTINCT nullif(bisac, '')) FROM title_subjects t WHERE t.primary_isbn13 = book)
        AS n_subjects,
    (SELECT count(DISTINCT nullif(asin, '')) FROM title_links t WHERE t.primary_isbn13 = book)
        AS n_asins,
    (SELECT count(DISTINCT nullif(retailer, '')) FROM title_links t WHERE t.primary_isbn13 = book)
        AS n_retailers,
    (SELECT count(DISTINCT start_date) FROM promo_grid WHERE primaryisbn13 = book)
        AS n_promo_starts,
    (SELECT count(DISTINCT campaign_id) FROM deal_report WHERE isbn13 = book) AS n_deals,
    (SELECT max(featured_date) FROM deal_report WHERE isbn13 = book) AS last_featured,
    (SELECT max(date) FROM book_monthly_traffic t WHERE t.primary_isbn13 = book)
        AS last_traffic_month,
    (SELECT arg_max_null(gv_share, date) FROM book_monthly_traffic t WHERE t.primary_isbn13 = book)
        AS last_gv_share
FROM (
    SELECT primary_isbn AS book, arg_min_null(title, doc_id) AS title
    FROM books WHERE primary_isbn <> '' GROUP BY primary_isbn
)
