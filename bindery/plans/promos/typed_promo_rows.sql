SELECT
    *,
    CASE
        WHEN tab IN ('September 2018', 'Ocotober 2018', 'November 2018', 'December 2018')
            THEN 'listed'
        WHEN contains(tab, 'Form') OR contains(tab, 'Metadata') THEN 'excluded'
        WHEN NOT regexp_full_match(split_part(tab, ' ', 2), '[+-]?\d+') THEN 'no_year'
        WHEN split_part(tab, ' ', 2)::DOUBLE < 2019 THEN 'too_old'
        ELSE 'read'
    END AS verdict,
    TRY_CAST(regexp_extract(promo_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS first_day,
    TRY_CAST(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS last_day,
    TRY_CAST(regexp_extract(promo_price, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(8, 2))
        AS price
FROM promo_rows
