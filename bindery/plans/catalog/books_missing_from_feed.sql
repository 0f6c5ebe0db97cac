-- uses: book_link_lists, book_links, newsletter_links
SELECT
    doc_id, primary_isbn13, chosen AS reason,
    coalesce(list_sum([json_array_length(v) FOR v IN json_extract(sites, '$.*')]), 0)::BIGINT
        AS n_other_links,
    (
        SELECT count(DISTINCT product_uri) FROM newsletter_links n
        WHERE product_uri <> '' AND n.primary_isbn13 IS NOT DISTINCT FROM b.primary_isbn13
    ) AS n_newsletter_links
FROM book_link_lists b ANTI JOIN book_links USING (doc_id)
