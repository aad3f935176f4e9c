WITH prices AS (
    SELECT product, date_trunc('week', collected_on) AS week_start, avg(sale_price) AS avg_price
    FROM {{typed_rows}}
    WHERE collected_on IS NOT NULL AND sale_price IS NOT NULL
    GROUP BY product, week_start
    QUALIFY week_start = max(week_start) OVER (PARTITION BY product)
), counts AS (
    SELECT brand, count(station_id) AS stations FROM {{station_dimension}} GROUP BY ALL
)
SELECT view_id, 'latest_weekly_price' AS panel, product AS label, avg_price AS amount
FROM dashboard_views JOIN prices ON list_contains(products, product)
UNION ALL
SELECT view_id, 'brand_share', brand,
       100.0 * stations / nullif(sum(stations) OVER (PARTITION BY view_id), 0)
FROM dashboard_views JOIN counts ON list_contains(brands, brand)
