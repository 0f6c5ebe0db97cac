WITH RECURSIVE links (a, b) AS (
    SELECT 'isbn:' || nullif(isbn13, ''), 'isbn:' || nullif(primary_isbn13, '') FROM pricing
    UNION SELECT 'isbn:' || nullif(isbn13, ''), 'asin:' || nullif(asin_kep, '') FROM kep_titles
    UNION SELECT 'isbn:' || nullif(reference_id, ''), 'asin:' || nullif(asin, '')
    FROM retail_catalog
    UNION SELECT 'isbn:' || nullif(primary_isbn, ''), 'asin:' || nullif(asin, '') FROM books
), arcs AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach (node, other) AS (
    SELECT a, a FROM arcs WHERE a IS NOT NULL
    UNION
    SELECT node, b FROM reach JOIN arcs ON a = other WHERE b IS NOT NULL
)
SELECT
    node[:4] AS kind, node[6:] AS identifier, min(other) AS cluster_id,
    count(*) FILTER (other LIKE 'isbn:%') AS n_isbns,
    count(*) FILTER (other LIKE 'asin:%') AS n_asins
FROM reach GROUP BY node
