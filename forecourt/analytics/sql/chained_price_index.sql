WITH prices AS (
    SELECT station_id, product, month_start, avg(sale_price) AS price
    FROM {{priced_rows}} WHERE station_id IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT *, lag(month_start) OVER (PARTITION BY product ORDER BY month_start) AS earlier_month
    FROM (SELECT DISTINCT product, month_start FROM prices)
), links AS (
    SELECT later.product, later.month_start, count(earlier.price) AS matched_stations,
           coalesce(geomean(later.price / earlier.price), 1) AS link_ratio
    FROM prices AS later
    JOIN calendar USING (product, month_start)
    LEFT JOIN prices AS earlier ON earlier.station_id = later.station_id
         AND earlier.product = later.product AND earlier.month_start = earlier_month
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY product ORDER BY month_start) AS price_index
FROM links
