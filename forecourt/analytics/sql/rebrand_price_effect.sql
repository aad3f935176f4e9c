WITH prices AS (
    SELECT station_id, collected_on,
           sale_price / avg(sale_price) OVER (PARTITION BY week_start) AS ratio
    FROM {{priced_rows}}
    WHERE product = 'GASOLINA'
)
SELECT station_id, switch_date, from_brand, to_brand,
       count(ratio) FILTER (switch_date - collected_on BETWEEN 1 AND 56) AS rows_before,
       avg(ratio) FILTER (switch_date - collected_on BETWEEN 1 AND 56) AS ratio_before,
       count(ratio) FILTER (collected_on - switch_date BETWEEN 0 AND 55) AS rows_after,
       avg(ratio) FILTER (collected_on - switch_date BETWEEN 0 AND 55) AS ratio_after
FROM {{brand_switches}} LEFT JOIN prices USING (station_id)
GROUP BY station_id, switch_date, from_brand, to_brand
