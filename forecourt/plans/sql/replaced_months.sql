SELECT year, month, count(*) AS row_count, count(DISTINCT station_id) AS stations,
       count(sale_price) AS priced_rows
FROM (
    SELECT * FROM {{typed_observations}}
    QUALIFY rank() OVER (PARTITION BY year, month ORDER BY delivery_no IS NULL) = 1
)
GROUP BY ALL
