-- uses: book_attributes
WITH volumes AS (
    SELECT
        series_name, volume, count(DISTINCT primary_isbn13) AS n_books,
        row_number() OVER (PARTITION BY series_name ORDER BY volume) AS place
    FROM book_attributes
    WHERE volume >= 1 AND series_name <> '' AND primary_isbn13 <> ''
    GROUP BY series_name, volume
)
SELECT
    series_name, count(*) AS n_volumes, max(volume) AS last_volume,
    max(volume) - count(*) AS n_missing, min(place) FILTER (place < volume) AS first_missing,
    count(*) FILTER (n_books > 1) AS n_shared
FROM volumes GROUP BY series_name
