SELECT *,
       lag(sale_price) OVER series AS prev_sale_price,
       lag(collected_on) OVER series AS prev_collected_on,
       (collected_on - lag(collected_on) OVER series)::INT AS days_since_prev
FROM {{silver_observations}}
WINDOW series AS (
    PARTITION BY station_id, product
    ORDER BY collected_on NULLS FIRST, sale_price NULLS FIRST, brand NULLS FIRST,
             purchase_price NULLS FIRST, region NULLS FIRST, state NULLS FIRST, city NULLS FIRST,
             station_name NULLS FIRST, street NULLS FIRST, street_number NULLS FIRST,
             address_extra NULLS FIRST, district NULLS FIRST, postal_code NULLS FIRST,
             unit NULLS FIRST
)
