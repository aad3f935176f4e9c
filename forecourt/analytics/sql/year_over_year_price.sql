WITH means AS (
    SELECT state, product, month_start, avg(sale_price) AS avg_price
    FROM {{priced_rows}} WHERE state IS NOT NULL GROUP BY ALL
)
SELECT own.*, own.avg_price / m.avg_price AS month_ratio, own.avg_price / y.avg_price AS year_ratio
FROM means AS own
LEFT JOIN means AS m ON m.state = own.state AND m.product = own.product
                    AND m.month_start = own.month_start - INTERVAL 1 MONTH
LEFT JOIN means AS y ON y.state = own.state AND y.product = own.product
                    AND y.month_start = own.month_start - INTERVAL 1 YEAR
