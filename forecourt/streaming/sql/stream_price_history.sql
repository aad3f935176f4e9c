SELECT *, lag(sale_price) OVER series AS prev_sale_price,
       lag(collected_on) OVER series AS prev_collected_on,
       (collected_on - lag(collected_on) OVER series)::INT AS days_since_prev
FROM (
    SELECT station_id, product, collected_on, min(sale_price) AS sale_price
    FROM {{upsert_corrections}}
    WHERE delivery_no IS NOT NULL
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY station_id, product ORDER BY collected_on)
