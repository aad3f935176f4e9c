SELECT station_id, product, collected_on, sale_price, year, month,
       lag(sale_price) OVER series AS prev_sale_price,
       lag(collected_on) OVER series AS prev_collected_on,
       (collected_on - lag(collected_on) OVER series)::INT AS days_since_prev
FROM (
    SELECT * FROM {{typed_observations}}
    QUALIFY rank() OVER (PARTITION BY year, month ORDER BY delivery_no DESC NULLS LAST) = 1
)
WINDOW series AS (
    PARTITION BY station_id, product ORDER BY collected_on NULLS FIRST, sale_price NULLS FIRST
)
