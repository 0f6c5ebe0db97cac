-- uses: promo_days
SELECT
    promo_day, country, retailer,
    count(DISTINCT primaryisbn13) AS n_books,
    count(DISTINCT primaryisbn13) FILTER (promo_price = 0) AS n_free,
    count(DISTINCT primaryisbn13) FILTER (start_date = promo_day) AS n_starting,
    min(promo_price) AS lowest_price
FROM promo_days GROUP BY ALL
