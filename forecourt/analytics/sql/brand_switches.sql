SELECT station_id, valid_from AS switch_date,
       lag(brand) OVER (PARTITION BY station_id ORDER BY version_no) AS from_brand,
       brand AS to_brand
FROM {{station_brand_history}}
QUALIFY version_no > 1
