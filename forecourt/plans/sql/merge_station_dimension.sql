WITH source AS (SELECT * FROM {{station_dimension}} WHERE station_id IS NOT NULL),
target AS (
    SELECT region, state, city, station_name, station_id, street, street_number, address_extra,
           district, postal_code, brand
    FROM warehouse_stations
    WHERE station_id IS NOT NULL
)
SELECT *, CASE WHEN station_id NOT IN (SELECT station_id FROM target) THEN 'inserted'
               WHEN station_id IN (SELECT station_id FROM (FROM source INTERSECT FROM target))
               THEN 'unchanged'
               ELSE 'updated' END AS change_type
FROM source
UNION ALL
SELECT *, 'retained' FROM target WHERE station_id NOT IN (SELECT station_id FROM source)
