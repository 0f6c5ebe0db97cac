-- uses: typed_promo_rows
SELECT
    tab, verdict, count(*) AS n_rows,
    count(*) FILTER (promo_date = 'TBD') AS n_tbd,
    count(*) FILTER (promo_date <> 'TBD' AND first_day IS NULL) AS n_bad_start,
    count(*) FILTER (last_day < first_day) AS n_reversed,
    count(*) FILTER (promo_price IS NOT NULL AND price IS NULL) AS n_bad_price
FROM typed_promo_rows GROUP BY tab, verdict
