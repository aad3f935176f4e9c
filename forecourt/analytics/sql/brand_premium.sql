WITH used AS (SELECT * FROM {{priced_rows}}),
rivals AS (
    SELECT state, city, product, week_start, own.brand, avg(sale_price) AS rival_price
    FROM (SELECT DISTINCT state, city, product, week_start, brand FROM used) AS own
    JOIN used USING (state, city, product, week_start)
    WHERE own.brand <> used.brand
    GROUP BY ALL
)
SELECT brand, product, year, count(*) AS compared_rows,
       median(sale_price / rival_price) AS median_ratio
FROM used JOIN rivals USING (state, city, product, week_start, brand)
GROUP BY ALL
