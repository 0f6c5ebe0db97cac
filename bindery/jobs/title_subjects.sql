SELECT coalesce(nullif(nullif(COLUMNS(*), 'nan'), 'None'), '')
FROM (SELECT unnest(bisacs) AS bisac, title, primary_isbn AS primary_isbn13 FROM books)
