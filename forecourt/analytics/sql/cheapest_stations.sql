SELECT state, city, product, week_start,
       (row_number() OVER (market ORDER BY sale_price, station_id))::INT AS price_rank,
       station_id, sale_price, count(*) OVER market AS stations,
       avg(sale_price) OVER market AS city_avg_price
FROM {{city_lows}}
WINDOW market AS (PARTITION BY state, city, product, week_start)
QUALIFY price_rank <= 3
