-- uses: promo_grid
WITH list_prices AS (
    SELECT primary_isbn, max(TRY_CAST(regexp_extract(
        regexp_replace(price, '[$,]', '', 'g'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1
    ) AS DECIMAL(12, 2))) AS list_price
    FROM books WHERE primary_isbn <> '' GROUP BY primary_isbn
)
SELECT DISTINCT primaryisbn13, campaign, start_date, end_date, promo_price, list_price
FROM promo_grid JOIN list_prices ON primary_isbn = primaryisbn13
WHERE country = 'US' AND list_price > 0 AND promo_price >= list_price
