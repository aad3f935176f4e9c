SELECT file_name, region, state, city, station_name, station_id, street, street_number,
       address_extra, district, postal_code, product, date_text AS collected_on,
       sale_text AS sale_price, purchase_text AS purchase_price, unit, brand, reasons
FROM (
    SELECT *, array_to_string(list_sort(list_distinct([
        CASE WHEN region IS NULL THEN 'null:region' END,
        CASE WHEN state IS NULL THEN 'null:state' END,
        CASE WHEN city IS NULL THEN 'null:city' END,
        CASE WHEN station_name IS NULL THEN 'null:station_name' END,
        CASE WHEN station_id IS NULL THEN 'null:station_id' END,
        CASE WHEN postal_code IS NULL THEN 'null:postal_code' END,
        CASE WHEN product IS NULL THEN 'null:product' END,
        CASE WHEN date_text IS NULL THEN 'null:collected_on' END,
        CASE WHEN sale_text IS NULL THEN 'null:sale_price' END,
        CASE WHEN brand IS NULL THEN 'null:brand' END,
        CASE WHEN product NOT IN (SELECT code FROM {{valid_codes}} WHERE column_name = 'product')
             THEN 'unknown:product' END,
        CASE WHEN region NOT IN (SELECT code FROM {{valid_codes}} WHERE column_name = 'region')
             THEN 'unknown:region' END,
        CASE WHEN state NOT IN (SELECT code FROM {{valid_codes}} WHERE column_name = 'state')
             THEN 'unknown:state' END,
        CASE WHEN date_text IS NOT NULL AND collected_on IS NULL THEN 'unparsed:collected_on' END,
        CASE WHEN sale_text IS NOT NULL AND sale_price IS NULL THEN 'unparsed:sale_price' END,
        CASE WHEN purchase_text IS NOT NULL AND purchase_price IS NULL
             THEN 'unparsed:purchase_price' END
    ])), ',') AS reasons
    FROM {{typed_rows}}
)
WHERE reasons <> ''
