-- uses: book_links, newsletter_links
SELECT
    primary_isbn13,
    count(*) AS n_blank_links,
    (
        SELECT count(DISTINCT nullif(n.product_uri, '')) FROM newsletter_links n
        WHERE n.primary_isbn13 = l.primary_isbn13
    ) AS n_newsletter_links
FROM book_links l JOIN books USING (doc_id)
WHERE partner_title IS NULL AND primary_isbn13 <> '' AND product_uri = ''
GROUP BY primary_isbn13
