-- uses: deal_report, promo_grid
SELECT
    campaign_id, isbn13, featured_date, deal_price_us,
    count(DISTINCT nullif(retailer, '')) AS n_retailers, min(promo_price) AS lowest_price,
    CASE
        WHEN count(primaryisbn13) = 0 THEN 'no_promo'
        WHEN bool_or(promo_price = deal_price_us) THEN 'same_price'
        ELSE 'other_price'
    END AS status
FROM deal_report LEFT JOIN promo_grid p
    ON primaryisbn13 = isbn13 AND country = 'US' AND featured_date BETWEEN start_date AND p.end_date
WHERE featured_date IS NOT NULL AND isbn13 <> ''
GROUP BY campaign_id, isbn13, featured_date, deal_price_us
