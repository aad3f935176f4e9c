SELECT week_start, product,
       CASE grouping(region, state, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'country'
       END AS area_level,
       region, state, city, count(*) AS row_count, count(DISTINCT station_id) AS stations,
       avg(sale_price) AS avg_price, min(sale_price) AS min_price, max(sale_price) AS max_price,
       stddev_samp(sale_price) AS stddev_price
FROM {{priced_rows}}
GROUP BY week_start, product, ROLLUP (region, state, city)
