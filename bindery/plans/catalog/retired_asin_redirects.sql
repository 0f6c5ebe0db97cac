-- uses: title_links
SELECT
    primary_isbn13,
    asin,
    (
        SELECT min(nullif(a.asin, '')) FROM title_links a
        WHERE a.primary_isbn13 = r.primary_isbn13 AND a.asin_active = 1
    ) AS active_asin
FROM title_links r
WHERE primary_isbn13 <> '' AND asin <> ''
GROUP BY primary_isbn13, asin HAVING max(asin_active) = 0
