-- uses: title_subjects
WITH given AS (
    SELECT *, count(*) OVER (PARTITION BY bisac) AS n
    FROM (SELECT DISTINCT primary_isbn13, bisac FROM title_subjects)
    WHERE primary_isbn13 <> '' AND bisac <> ''
)
SELECT
    a.bisac AS bisac_a, b.bisac AS bisac_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT primary_isbn13) FROM given) / (a.n * b.n) AS lift
FROM given a JOIN given b ON a.primary_isbn13 = b.primary_isbn13 AND a.bisac < b.bisac
GROUP BY a.bisac, b.bisac, a.n, b.n
