-- uses: title_links
WITH used AS (
    SELECT DISTINCT
        publisher, primary_isbn13, if(product_uri <> '', nullif(retailer, ''), NULL) AS shop
    FROM title_links WHERE primary_isbn13 <> ''
)
SELECT
    publisher, retailer, count(DISTINCT primary_isbn13) AS n_books,
    count(DISTINCT primary_isbn13) FILTER (shop = retailer) AS n_linked,
    n_linked / n_books AS coverage
FROM used, (SELECT DISTINCT shop AS retailer FROM used WHERE shop IS NOT NULL)
GROUP BY publisher, retailer
