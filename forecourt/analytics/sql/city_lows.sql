-- Each station's lowest price per city, product and week.
SELECT state, city, product, week_start, station_id, min(sale_price) AS sale_price
FROM {{priced_rows}}
WHERE state IS NOT NULL AND city IS NOT NULL AND station_id IS NOT NULL
GROUP BY ALL
