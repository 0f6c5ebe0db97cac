SELECT
    entry_id,
    primary_isbn AS primary_isbn13,
    coalesce(len([i FOR i IN retailer_links['1'] IF i.name IS NOT NULL AND i.url <> '']), 0)
        AS n_usable_links
FROM newsletter_books n
WHERE EXISTS (
    FROM books b
    WHERE b.partner_title IS NOT NULL AND b.primary_isbn IS NOT DISTINCT FROM n.primary_isbn
)
