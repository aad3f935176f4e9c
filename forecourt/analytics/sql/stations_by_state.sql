SELECT state, count(station_id) AS stations FROM {{station_dimension}} GROUP BY ALL
