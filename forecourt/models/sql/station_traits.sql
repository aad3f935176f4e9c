SELECT station_id, median(ratio) AS price_level,
       avg((sale_price <> prev_sale_price)::INT) AS change_rate,
       avg((product IN ('DIESEL', 'DIESEL S10'))::INT) AS diesel_share
FROM (
    SELECT *, sale_price / avg(sale_price) OVER (PARTITION BY product, week_start) AS ratio
    FROM {{daily_prices}}
)
GROUP BY station_id
HAVING count(prev_sale_price) >= 20
