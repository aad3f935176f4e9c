WITH centred AS (
    SELECT *, date_trunc('week', collected_on) AS week_start,
           median(sale_price) OVER peers AS median_price
    FROM {{typed_rows}}
    WHERE state IS NOT NULL AND product IS NOT NULL AND collected_on IS NOT NULL
      AND sale_price IS NOT NULL
    WINDOW peers AS (PARTITION BY state, product, date_trunc('week', collected_on))
    QUALIFY count(*) OVER peers >= 5
)
SELECT state, product, station_id, collected_on, sale_price, median_price,
       median(abs(sale_price - median_price)) OVER (PARTITION BY state, product, week_start) AS mad
FROM centred
QUALIFY round(abs(sale_price - median_price) - greatest(5 * mad, abs(median_price) / 5), 9) > 0
