WITH daily AS (SELECT * FROM {{daily_prices}})
SELECT e.station_id, e.collected_on, e.sale_price AS ethanol_price,
       g.collected_on AS gasoline_date, g.sale_price AS gasoline_price,
       e.sale_price / g.sale_price AS price_ratio,
       e.sale_price::VARCHAR::DECIMAL(35, 15) <= 0.7 * g.sale_price::VARCHAR::DECIMAL(35, 15) AS ethanol_pays
FROM daily AS e
LEFT JOIN daily AS g ON g.station_id = e.station_id AND g.product = 'GASOLINA'
                    AND e.collected_on - g.collected_on BETWEEN 0 AND 14
WHERE e.product = 'ETANOL'
QUALIFY row_number() OVER (
    PARTITION BY e.station_id, e.collected_on ORDER BY g.collected_on DESC
) = 1
