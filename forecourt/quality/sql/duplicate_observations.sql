SELECT station_id, product, collected_on, count(*) AS row_count,
       count(DISTINCT [region, state, city, station_name, street, street_number, address_extra,
                       district, postal_code, date_text, sale_text, purchase_text, unit, brand])
           AS variants,
       count(DISTINCT file_name) AS file_count,
       min(sale_price) AS min_price, max(sale_price) AS max_price,
       (min(sale_price) < max(sale_price)) IS TRUE AS price_conflict
FROM {{typed_rows}}
WHERE station_id IS NOT NULL AND product IS NOT NULL AND collected_on IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
