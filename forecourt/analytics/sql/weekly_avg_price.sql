SELECT date_trunc('week', collected_on)::DATE AS week_start, product, avg(sale_price) AS avg_price
FROM {{typed_rows}}
WHERE product IN ('DIESEL', 'DIESEL S10', 'GASOLINA', 'GASOLINA ADITIVADA')
GROUP BY ALL
ORDER BY week_start NULLS FIRST, product
