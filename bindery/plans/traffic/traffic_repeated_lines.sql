-- uses: monthly_traffic
SELECT
    date, count(*) AS n_rows, count(*) FILTER (is_repeat) AS n_repeats,
    sum(total_gv_pct) AS gv_share, sum(total_gv_pct * is_repeat::INT) AS repeated_share
FROM (SELECT *, row_number() OVER (PARTITION BY line) > 1 AS is_repeat FROM monthly_traffic line)
GROUP BY date
