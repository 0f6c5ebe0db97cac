-- uses: typed_promo_rows, promo_grid
WITH planned AS (
    SELECT (
        campaign_type, first_day, last_day, primary_isbn, price,
        regexp_replace(c, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
        regexp_replace(r, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            .replace('B&N', 'Barnes & Noble')
    ) AS offer
    FROM typed_promo_rows,
        unnest(coalesce(string_split(country, ','), [NULL])) s (c),
        unnest(coalesce(string_split(retailer, ','), [NULL])) t (r)
    WHERE verdict IN ('listed', 'read') AND promo_date IS DISTINCT FROM 'TBD'
)
SELECT promo_grid.*
FROM promo_grid ANTI JOIN planned
    ON offer = (campaign, start_date, end_date, primaryisbn13, promo_price, country, retailer)
