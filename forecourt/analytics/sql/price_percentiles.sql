SELECT state, product, month_start, count(*) AS row_count,
       quantile_cont(sale_price, 0.10) AS p10, quantile_cont(sale_price, 0.25) AS p25,
       quantile_cont(sale_price, 0.50) AS p50, quantile_cont(sale_price, 0.75) AS p75,
       quantile_cont(sale_price, 0.90) AS p90
FROM {{priced_rows}}
WHERE state IS NOT NULL
GROUP BY ALL
