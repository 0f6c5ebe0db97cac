SELECT
    file_id, nullif(asin, '') AS asin, nullif(title, '') AS title,
    TRY_CAST(regexp_extract(
        replace(regexp_replace(COLUMNS('gv|uv|conv'), '[^0-9,.-]', ' ', 'g'), ',', ''),
        '^ *(-?(\d+\.?\d*|\.\d+)) *$', 1
    ) AS DOUBLE)
FROM traffic_rows
