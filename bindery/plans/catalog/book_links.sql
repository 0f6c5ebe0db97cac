-- uses: book_link_lists
SELECT
    doc_id, position, primary_isbn13,
    item ->> '$.name' AS retailer,
    if(retailer IS NULL, NULL, item ->> '$.url') AS product_uri
FROM (
    SELECT *, unnest(items) AS item, unnest(range(len(items)))::INT AS position FROM book_link_lists
)
