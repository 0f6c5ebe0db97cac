-- uses: promo_grid, title_links
WITH planned AS (
    SELECT *, regexp_replace(lower(retailer), '[^\pL\pN]', '', 'g') AS shop
    FROM promo_grid WHERE primaryisbn13 <> '' AND retailer <> ''
), linked AS (
    SELECT
        primary_isbn13 AS primaryisbn13,
        regexp_replace(lower(retailer), '[^\pL\pN]', '', 'g') AS shop
    FROM title_links WHERE retailer <> '' AND product_uri <> ''
)
SELECT
    primaryisbn13, shop, count(*) AS n_promotions, max(start_date) AS last_start,
    CASE
        WHEN shop NOT IN (SELECT shop FROM linked) THEN 'shop_not_in_feed'
        WHEN NOT EXISTS (FROM books WHERE primary_isbn = primaryisbn13) THEN 'unknown_isbn'
        ELSE 'no_link'
    END AS reason
FROM planned ANTI JOIN linked USING (primaryisbn13, shop)
GROUP BY primaryisbn13, shop
