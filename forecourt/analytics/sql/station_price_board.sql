SELECT station_id,
       max(sale_price) FILTER (product = 'DIESEL') AS diesel,
       max(sale_price) FILTER (product = 'DIESEL S10') AS diesel_s10,
       max(sale_price) FILTER (product = 'ETANOL') AS etanol,
       max(sale_price) FILTER (product = 'GASOLINA') AS gasolina,
       max(sale_price) FILTER (product = 'GASOLINA ADITIVADA') AS gasolina_aditivada,
       max(sale_price) FILTER (product = 'GNV') AS gnv,
       max(collected_on) AS newest_date, min(collected_on) AS oldest_date
FROM (
    SELECT * FROM {{daily_prices}}
    WHERE product IN (SELECT code FROM {{valid_codes}} WHERE column_name = 'product')
    QUALIFY collected_on = max(collected_on) OVER (PARTITION BY station_id, product)
)
GROUP BY station_id
