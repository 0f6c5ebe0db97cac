WITH lists AS (
    SELECT *, if(retailer_links IS NULL, [{name: '', url: ''}], retailer_links['1']) AS items
    FROM newsletter_books
)
SELECT
    entry_id, position, primary_isbn AS primary_isbn13,
    item.name AS retailer, item.url AS product_uri
FROM (SELECT *, unnest(items) AS item, unnest(range(len(items)))::INT AS position FROM lists)
WHERE item.name IS NOT NULL
