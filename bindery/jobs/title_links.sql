-- uses: book_attributes, book_links, newsletter_links, asin_crosswalk
WITH own AS (
    SELECT a.*, l.retailer, l.product_uri, b.award_winner AS raw_award
    FROM book_attributes a JOIN book_links l USING (doc_id) JOIN books b USING (doc_id)
), by_asin AS (
    SELECT own.* REPLACE (coalesce(c.asin, own.asin) AS asin), 1 AS asin_active
    FROM own LEFT JOIN asin_crosswalk c
        ON c.primary_isbn13 = own.primary_isbn13
        AND c.source = if(partner_title = 'N', 'catalog', '')
    UNION ALL
    SELECT own.* REPLACE (c.asin AS asin), 0
    FROM own JOIN asin_crosswalk c ON c.primary_isbn13 = own.primary_isbn13
    WHERE partner_title = 'N' AND c.source = 'kep'
), exchanged AS (
    SELECT b.* REPLACE (n.retailer AS retailer, n.product_uri AS product_uri)
    FROM by_asin b LEFT JOIN newsletter_links n
        ON n.primary_isbn13 IS NOT DISTINCT FROM b.primary_isbn13
        AND n.product_uri IS DISTINCT FROM ''
    WHERE partner_title = 'Y'
    UNION ALL
    SELECT b.* REPLACE (n.retailer AS retailer, n.product_uri AS product_uri)
    FROM by_asin b LEFT JOIN newsletter_links n
        ON n.primary_isbn13 IS NOT DISTINCT FROM b.primary_isbn13
    WHERE partner_title = 'N' AND b.product_uri = ''
    UNION ALL
    FROM by_asin WHERE partner_title = 'N' AND product_uri IS DISTINCT FROM ''
), feed AS (
    SELECT DISTINCT * EXCLUDE (doc_id) REPLACE (
        coalesce(retailer, '') AS retailer,
        coalesce(product_uri, '') AS product_uri,
        coalesce(description, '') AS description
    )
    FROM exchanged
)
SELECT * EXCLUDE (raw_award, libraryprice, reviewquote), libraryprice, reviewquote FROM feed
