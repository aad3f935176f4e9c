SELECT week_start, product,
       count(*) FILTER (step > 0) AS rises, count(*) FILTER (step < 0) AS cuts,
       count(*) FILTER (step = 0) AS holds,
       avg(step) FILTER (step > 0) AS avg_rise, avg(-step) FILTER (step < 0) AS avg_cut
FROM (SELECT *, sale_price - prev_sale_price AS step FROM {{daily_prices}})
WHERE step IS NOT NULL
GROUP BY ALL
