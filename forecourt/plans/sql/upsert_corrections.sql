SELECT * EXCLUDE (file_name, received_at, date_text, sale_text, purchase_text, year, month)
FROM {{typed_observations}}
WHERE delivery_no IS NULL
   OR (station_id IS NOT NULL AND product IS NOT NULL AND collected_on IS NOT NULL)
QUALIFY rank() OVER (
    PARTITION BY station_id, product, collected_on ORDER BY delivery_no DESC NULLS LAST
) = 1
