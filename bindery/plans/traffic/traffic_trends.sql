-- uses: monthly_traffic
WITH shares AS (
    SELECT
        asin, date, year(date) * 12 + month(date) AS m, sum(total_gv_pct) AS share,
        m - row_number() OVER (PARTITION BY asin ORDER BY date) AS run
    FROM monthly_traffic WHERE asin IS NOT NULL GROUP BY asin, date
)
SELECT
    a.asin, a.date, a.share AS gv_share,
    max(b.share) FILTER (a.m - b.m = 1) AS prior_month_share,
    max(b.share) FILTER (a.m - b.m = 12) AS prior_year_share,
    avg(b.share) FILTER (a.m - b.m <= 2) AS mean_3_months,
    (count(*) FILTER (a.run = b.run))::INT AS run_months
FROM shares a JOIN shares b ON a.asin = b.asin AND b.m <= a.m
GROUP BY a.asin, a.date, a.share
