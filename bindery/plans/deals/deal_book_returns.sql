-- uses: deal_report
WITH campaigns AS (
    SELECT
        max(coalesce(deal_cost, 0))::DOUBLE AS cost,
        max(coalesce(list_sum([*COLUMNS('^total_sales_')]), 0))::DOUBLE AS sales,
        coalesce(list(DISTINCT isbn13) FILTER (isbn13 <> ''), [NULL]) AS isbns
    FROM deal_report WHERE campaign_id IS NOT NULL AND state = 'Completed' GROUP BY campaign_id
)
SELECT
    isbn13, count(*) AS n_campaigns, sum(cost / len(isbns)) AS total_cost,
    sum(sales / len(isbns)) AS total_sales,
    if(total_cost > 0, total_sales / total_cost, NULL) AS sales_per_cost
FROM (SELECT *, unnest(isbns) AS isbn13 FROM campaigns) GROUP BY isbn13
