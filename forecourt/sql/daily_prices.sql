-- The lowest price per station, product and day, with the one before it.
SELECT *, lag(sale_price) OVER series AS prev_sale_price,
       lag(collected_on) OVER series AS prev_collected_on
FROM (
    SELECT station_id, product, collected_on, week_start, min(sale_price) AS sale_price
    FROM {{priced_rows}}
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY station_id, product ORDER BY collected_on)
