SELECT station_id, product, collected_on, purchase_price,
       lag(collected_on) OVER series AS prev_collected_on,
       lag(purchase_price) OVER series AS prev_purchase_price
FROM {{typed_rows}}
WINDOW series AS (
    PARTITION BY station_id, product ORDER BY collected_on NULLS FIRST, purchase_price NULLS FIRST
)
