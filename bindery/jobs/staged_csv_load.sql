WITH texts AS (SELECT doc_id, primary_isbn, title, description, reviewquote FROM books)
SELECT 'empty_as_null' AS target, doc_id, nullif(COLUMNS(* EXCLUDE doc_id), '') FROM texts
UNION ALL
SELECT 'keep_empty', doc_id, coalesce(COLUMNS(* EXCLUDE doc_id), '') FROM texts
