-- uses: promo_days
SELECT
    primaryisbn13, country, retailer, count(*) AS n_days, min(promo_day) AS first_day,
    max(promo_day) AS last_day, max(spread)::DECIMAL(9, 2) AS max_spread
FROM (
    SELECT
        primaryisbn13, country, retailer, promo_day, max(promo_price) - min(promo_price) AS spread
    FROM promo_days GROUP BY ALL HAVING count(DISTINCT promo_price) > 1
)
GROUP BY ALL
