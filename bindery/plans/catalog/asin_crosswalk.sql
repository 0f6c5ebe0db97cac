SELECT DISTINCT source, asin, primary_isbn13
FROM (
    SELECT 'kep' AS source, asin_kep AS asin, isbn13
    FROM kep_titles WHERE asin_kep <> '' AND isbn13 <> ''
    UNION ALL
    SELECT 'catalog', asin, reference_id FROM retail_catalog WHERE activate = 1 AND asin IS NOT NULL
) JOIN pricing USING (isbn13)
WHERE primary_isbn13 IS NOT NULL
