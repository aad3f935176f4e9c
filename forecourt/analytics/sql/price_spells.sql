WITH runs AS (
    SELECT station_id, product, min(collected_on) AS first_date, max(collected_on) AS last_date,
           sale_price, count(*) AS observed_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, product ORDER BY collected_on)
                  - row_number() OVER (
                      PARTITION BY station_id, product, sale_price ORDER BY collected_on
                  ) AS run
        FROM {{daily_prices}}
    )
    GROUP BY station_id, product, sale_price, run
)
SELECT *, lead(sale_price) OVER series AS next_price,
       (lead(first_date) OVER series - first_date)::INT AS days_held
FROM runs
WINDOW series AS (PARTITION BY station_id, product ORDER BY first_date)
