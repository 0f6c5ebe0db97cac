WITH plain AS (
    SELECT row_id, regexp_extract(
        COLUMNS('campaign_id|^deal_|^estimated_|^total_'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1
    )
    FROM (SELECT * REPLACE (regexp_replace(deal_cost, '[$,]', '', 'g') AS deal_cost) FROM deal_rows)
), others AS (
    SELECT
        row_id,
        report_date,
        nullif(COLUMNS('title|author|category|state'), ''),
        try_strptime(
            regexp_extract(COLUMNS('(submitted|featured|end)_date'), '^\d\d?/\d\d?/\d{4}$'),
            '%m/%d/%Y'
        )::DATE
    FROM deal_rows
)
SELECT
    row_id, report_date,
    TRY_CAST(trunc(TRY_CAST(campaign_id AS DECIMAL(38, 18))) AS BIGINT) AS campaign_id,
    title, author, submitted_date, featured_date, end_date, category,
    TRY_CAST(deal_cost AS DECIMAL(12, 2)) AS deal_cost,
    state,
    TRY_CAST(COLUMNS('^deal_price_') AS DECIMAL(10, 2)),
    TRY_CAST(trunc(TRY_CAST(COLUMNS('^estimated_|^total_clicks_') AS DECIMAL(38, 18))) AS BIGINT),
    TRY_CAST(COLUMNS('^total_sales_') AS DECIMAL(10, 2))
FROM plain JOIN others USING (row_id)
