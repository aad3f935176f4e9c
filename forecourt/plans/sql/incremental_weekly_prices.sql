SELECT date_trunc('week', collected_on)::DATE AS week_start, product, count(*) AS row_count,
       count(sale_price) AS priced_rows, avg(sale_price) AS avg_price
FROM {{upsert_corrections}}
WHERE product IS NOT NULL AND collected_on IS NOT NULL
GROUP BY ALL
