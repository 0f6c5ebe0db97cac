WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), runs AS (
    SELECT
        doc_id,
        unnest(range(len(words) - 2)) AS start,
        unnest([words[i + 1:i + 3] FOR i IN range(len(words) - 2)]) AS run
    FROM split
), repeated AS (
    SELECT doc_id, unnest([start, start + 1, start + 2]) AS place
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS n_places FROM repeated GROUP BY 1) USING (doc_id)
