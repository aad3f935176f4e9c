SELECT station_id, product, brand, collected_on, sale_price, year, month
FROM {{typed_rows}}
WHERE collected_on BETWEEN DATE '2021-01-03' AND DATE '2022-04-25'
