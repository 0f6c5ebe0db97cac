-- uses: book_attributes
WITH documents AS (
    SELECT a.* REPLACE (books.award_winner AS award_winner)
    FROM book_attributes a JOIN books USING (doc_id) WHERE primary_isbn13 <> ''
), variants AS (
    SELECT primary_isbn13, attribute, cell, count(*) AS n, min(doc_id) AS doc_id
    FROM (SELECT doc_id, COLUMNS(* EXCLUDE doc_id)::VARCHAR FROM documents)
    UNPIVOT INCLUDE NULLS (cell FOR attribute IN (COLUMNS(* EXCLUDE (doc_id, primary_isbn13))))
    GROUP BY ALL
)
SELECT
    primary_isbn13, attribute, sum(n)::BIGINT AS n_documents, count(*) AS n_values,
    first(doc_id ORDER BY n DESC, doc_id) AS majority_doc_id
FROM variants GROUP BY primary_isbn13, attribute HAVING n_values > 1
