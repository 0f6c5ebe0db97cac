WITH RECURSIVE parents AS (
    SELECT isbn13, min(primary_isbn13) FILTER (primary_isbn13 <> isbn13) AS parent
    FROM pricing WHERE isbn13 <> '' AND primary_isbn13 <> '' GROUP BY isbn13
), walks AS (
    SELECT isbn13, isbn13 AS reached, [isbn13] AS path FROM parents
    UNION ALL
    SELECT w.isbn13, p.parent, list_append(w.path, p.parent)
    FROM walks w JOIN parents p ON p.isbn13 = w.reached
    WHERE NOT list_contains(w.path, p.parent)
), ends AS (
    FROM walks WHERE reached NOT IN (SELECT isbn13 FROM parents WHERE parent IS NOT NULL)
)
SELECT isbn13, reached AS root_isbn, (len(path) - 1)::INT AS hops, reached IS NULL AS cyclic
FROM parents LEFT JOIN ends USING (isbn13)
