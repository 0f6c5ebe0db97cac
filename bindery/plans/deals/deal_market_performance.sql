-- uses: deal_values
WITH campaigns AS (
    FROM deal_values
    WHERE report_date = (SELECT max(report_date) FROM deal_rows) AND campaign_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY campaign_id)
), markets AS (
    SELECT
        category, year(featured_date)::INT AS featured_year,
        unnest(['us', 'uk', 'ca', 'in', 'au']) AS market,
        unnest([*COLUMNS('^estimated_')]) AS reach,
        unnest([*COLUMNS('^total_clicks_')]) AS clicks,
        unnest([*COLUMNS('^total_sales_')]) AS sales
    FROM campaigns WHERE state = 'Completed'
)
SELECT
    market, category, featured_year, count(*) AS n_campaigns, sum(reach)::BIGINT AS subscribers,
    sum(clicks)::BIGINT AS total_clicks, sum(sales)::DECIMAL(20, 2) AS total_sales,
    total_clicks / subscribers AS click_rate
FROM markets WHERE reach > 0 AND clicks IS NOT NULL
GROUP BY market, category, featured_year
