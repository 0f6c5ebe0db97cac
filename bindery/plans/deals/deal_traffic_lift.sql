-- uses: deal_report, book_monthly_traffic
WITH deals AS (
    SELECT
        isbn13, date_trunc('month', featured_date)::DATE AS deal_month,
        count(DISTINCT campaign_id) AS n_campaigns
    FROM deal_report WHERE state = 'Completed' AND featured_date IS NOT NULL AND isbn13 <> ''
    GROUP BY ALL
)
SELECT
    isbn13, deal_month, n_campaigns,
    max(gv_share) FILTER (date = deal_month) AS deal_share,
    avg(gv_share) FILTER (date < deal_month) AS base_share,
    (count(gv_share) FILTER (date < deal_month))::INT AS base_months,
    if(base_share > 0, deal_share / base_share, NULL) AS lift
FROM deals LEFT JOIN book_monthly_traffic
    ON primary_isbn13 = isbn13 AND date BETWEEN deal_month - INTERVAL 3 MONTH AND deal_month
GROUP BY isbn13, deal_month, n_campaigns
