-- uses: book_slugs
WITH plain AS (
    SELECT doc_id, regexp_extract(
        COLUMNS('apple_ean|page_count|volume'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1
    )
    FROM books
), numbers AS (
    SELECT doc_id, TRY_CAST(trunc(TRY_CAST(COLUMNS(* EXCLUDE doc_id) AS DECIMAL(38, 18))) AS BIGINT)
    FROM plain
)
SELECT
    doc_id, title, primary_isbn AS primary_isbn13, asin, numbers.apple_ean, google_id, publisher,
    territories,
    if(marketingservices = 'Yes', 'Y', 'N') AS marketingservices,
    CASE publicdomain WHEN 'Yes' THEN 'Y' WHEN 'No' THEN 'N' END AS publicdomain,
    numbers.page_count,
    if(bundle = 'Yes', 'Y', 'N') AS bundle,
    print,
    if(partner_title IS NULL, 'N', 'Y') AS partner_title,
    bisac_status, pub_date, onsaledate AS live_date, price AS us_list_price, series_name,
    numbers.volume,
    CASE award_winner WHEN 'true' THEN 'Y' WHEN 'false' THEN 'N' ELSE award_winner END
        AS award_winner,
    slug AS legacy_slugs,
    image,
    regexp_replace(description, '<[^>\n]*>', '', 'g') AS description,
    CASE libraryprice WHEN 'Yes' THEN 'Y' WHEN 'No' THEN 'N' ELSE libraryprice END AS libraryprice,
    coalesce(reviewquote, '') AS reviewquote
FROM books JOIN numbers USING (doc_id) JOIN book_slugs USING (doc_id)
