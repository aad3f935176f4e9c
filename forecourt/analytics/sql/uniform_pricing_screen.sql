WITH uniform AS (
    SELECT state, city, product, week_start, count(*) AS stations
    FROM {{city_lows}}
    GROUP BY ALL
    HAVING count(*) >= 5
       AND max(sale_price)::VARCHAR::DECIMAL(35, 15) <= 1.01 * min(sale_price)::VARCHAR::DECIMAL(35, 15)
)
SELECT state, city, product, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*)::INT AS weeks, min(stations) AS min_stations
FROM (
    SELECT *, row_number() OVER (PARTITION BY state, city, product ORDER BY week_start) AS place
    FROM uniform
)
GROUP BY state, city, product, week_start - 7 * place::INT
HAVING count(*) >= 4
