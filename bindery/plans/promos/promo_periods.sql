-- uses: promo_days
WITH runs AS (
    SELECT *, promo_day - (
        dense_rank() OVER (PARTITION BY primaryisbn13, country, retailer ORDER BY promo_day)
    )::INT AS run
    FROM promo_days
)
SELECT
    primaryisbn13, country, retailer, min(promo_day) AS period_start, max(promo_day) AS period_end,
    count(*) FILTER (promo_day = start_date) AS n_promotions, min(promo_price) AS lowest_price,
    (
        period_start - 1
        - lag(period_end) OVER (PARTITION BY primaryisbn13, country, retailer ORDER BY period_start)
    )::INT AS rest_days
FROM runs GROUP BY primaryisbn13, country, retailer, run
