SELECT station_id, product, collected_on, sale_price, count(*) OVER span AS window_rows,
       avg(sale_price) OVER span AS avg_28d, min(sale_price) OVER span AS min_28d,
       max(sale_price) OVER span AS max_28d
FROM {{priced_rows}}
WHERE station_id IS NOT NULL
WINDOW span AS (
    PARTITION BY station_id, product ORDER BY collected_on RANGE INTERVAL 27 DAY PRECEDING
)
