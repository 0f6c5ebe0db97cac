-- uses: monthly_traffic
WITH ranked AS (
    SELECT
        date, asin, round(sum(total_gv_pct), 4) AS gv_share,
        row_number() OVER (PARTITION BY date ORDER BY gv_share DESC, asin) AS place
    FROM monthly_traffic WHERE asin IS NOT NULL AND total_gv_pct IS NOT NULL GROUP BY date, asin
)
SELECT a.date, a.place::INT AS position, a.asin, a.gv_share, b.place AS previous_position
FROM ranked a LEFT JOIN ranked b ON a.asin = b.asin AND b.date = a.date - INTERVAL 1 MONTH
WHERE a.place <= 20
