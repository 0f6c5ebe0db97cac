WITH parsed AS (
    SELECT doc_id, primary_isbn AS primary_isbn13, TRY_CAST(retailer_site_links AS JSON) AS sites
    FROM books
)
SELECT
    *,
    CASE
        WHEN json_type(sites, '$."6"') = 'ARRAY' THEN 'site_6'
        WHEN json_type(sites, '$."1"') = 'ARRAY' THEN 'site_1'
        WHEN json_type(sites) = 'ARRAY' THEN 'bare_array'
        WHEN json_type(sites) = 'OBJECT' AND len(json_keys(sites)) = 0 THEN 'empty_object'
        WHEN json_type(sites) = 'OBJECT' THEN 'other_object'
    END AS chosen,
    CASE chosen
        WHEN 'site_6' THEN json_extract(sites, '$."6"[*]')
        WHEN 'site_1' THEN json_extract(sites, '$."1"[*]')
        WHEN 'bare_array' THEN json_extract(sites, '$[*]')
        WHEN 'empty_object' THEN []
        WHEN 'other_object' THEN ['{}'::JSON]
        ELSE ['{"name": "", "url": ""}'::JSON]
    END AS items
FROM parsed
