-- uses: typed_promo_rows
WITH pools AS (
    SELECT
        campaign_type, first_day, last_day, primary_isbn, price, title_list,
        min(row_id) AS first_row,
        coalesce(string_split(string_agg(country, ','), ','), [NULL]) AS countries,
        coalesce(string_split(string_agg(retailer, ','), ','), [NULL]) AS retailers
    FROM typed_promo_rows
    WHERE verdict IN ('listed', 'read') AND promo_date IS DISTINCT FROM 'TBD'
    GROUP BY ALL
), pairs AS (
    SELECT
        pools.*,
        regexp_replace(c, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS country,
        regexp_replace(r, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS shop
    FROM pools, unnest(countries) s (c), unnest(retailers) t (r)
)
SELECT
    campaign_type AS campaign, country, first_day AS start_date, last_day AS end_date,
    primary_isbn AS primaryisbn13, price AS promo_price,
    replace(shop, 'B&N', 'Barnes & Noble') AS retailer, title_list
FROM pairs
QUALIFY row_number() OVER (
        PARTITION BY campaign_type, country, first_day, last_day, primary_isbn, price, shop
        ORDER BY first_row
    ) = 1
    AND coalesce(length(primary_isbn), 0) <= 13
    AND greatest(length(campaign), length(country), length(retailer), length(title_list), 0) <= 100
