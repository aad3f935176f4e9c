SELECT station_id, product, collected_on, sale_price,
       lag(sale_price) OVER series AS prev_sale_price,
       lag(collected_on) OVER series AS prev_collected_on,
       (collected_on - lag(collected_on) OVER series)::INT AS days_since_prev
FROM {{typed_observations}}
WINDOW series AS (
    PARTITION BY station_id, product ORDER BY collected_on NULLS FIRST, sale_price NULLS FIRST
)
