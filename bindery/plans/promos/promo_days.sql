-- uses: promo_grid
SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS promo_day
FROM promo_grid
WHERE primaryisbn13 <> '' AND country <> '' AND retailer <> '' AND start_date <= end_date
