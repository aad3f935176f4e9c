WITH bases AS (
    SELECT station_id, product, max(collected_on) AS base_date,
           arg_max(sale_price, collected_on) AS base_price
    FROM {{daily_prices}}
    GROUP BY ALL
)
SELECT received_at, station_id, product, collected_on, sale_price, base_date, base_price,
       sale_price / base_price AS price_ratio
FROM {{typed_updates}} JOIN bases USING (station_id, product)
WHERE sale_price > 0 AND collected_on > base_date
  AND abs(sale_price::VARCHAR::DECIMAL(35, 15) - base_price::VARCHAR::DECIMAL(35, 15))
      > 0.15 * base_price::VARCHAR::DECIMAL(35, 15)
