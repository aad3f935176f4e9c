SELECT station_id, product, sale_price, brand, collected_on
FROM {{typed_rows}}
QUALIFY row_number() OVER (
    PARTITION BY station_id, product ORDER BY collected_on DESC, sale_price, brand
) = 1
