-- uses: book_slugs
SELECT
    slug, count(DISTINCT primary_isbn) AS n_books, count(*) AS n_documents,
    count(*) FILTER (origin = 'legacy') AS n_legacy, min(primary_isbn) AS first_isbn
FROM books JOIN book_slugs USING (doc_id)
WHERE primary_isbn <> ''
GROUP BY slug HAVING n_books > 1
