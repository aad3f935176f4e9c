-- The change of each station's lowest gasoline price in a district since the week before.
WITH lows AS (
    SELECT state, city, district, station_id, week_start, min(sale_price)::VARCHAR::DECIMAL(35, 15) AS low
    FROM {{priced_rows}}
    WHERE product = 'GASOLINA' AND state IS NOT NULL AND city IS NOT NULL
      AND district IS NOT NULL AND station_id IS NOT NULL
    GROUP BY ALL
)
SELECT state, city, district, station_id, week_start, lows.low - earlier.low AS change
FROM lows
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM lows) AS earlier
USING (state, city, district, station_id, week_start)
