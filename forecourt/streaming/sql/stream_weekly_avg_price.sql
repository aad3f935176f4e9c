SELECT date_trunc('week', collected_on)::DATE AS week_start, product, count(*) AS priced_rows,
       avg(sale_price) AS avg_price
FROM {{typed_rows}}
WHERE product IS NOT NULL AND collected_on IS NOT NULL AND sale_price IS NOT NULL
GROUP BY ALL
