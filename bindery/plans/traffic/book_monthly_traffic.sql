-- uses: monthly_traffic, title_links
SELECT
    date, primary_isbn13, count(*) AS n_rows, count(DISTINCT asin) AS n_asins,
    sum(total_gv_pct) AS gv_share, avg(conv_pctl) AS mean_conv_pctl
FROM monthly_traffic LEFT JOIN (
    SELECT asin, min(nullif(primary_isbn13, '')) AS primary_isbn13 FROM title_links GROUP BY asin
) USING (asin)
GROUP BY date, primary_isbn13
