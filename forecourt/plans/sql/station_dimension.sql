SELECT region, state, city, station_name, station_id, street, street_number, address_extra,
       district, postal_code, brand
FROM {{typed_rows}}
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY collected_on DESC, brand, state, city, region, station_name, street, street_number,
             address_extra, district, postal_code
) = 1
