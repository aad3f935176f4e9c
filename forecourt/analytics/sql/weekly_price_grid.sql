SELECT station_id, product, grid_week AS week_start, sale_price, weeks_carried
FROM (
    SELECT *, week_start + 7 * weeks_carried AS grid_week, max(week_start) OVER () AS last_week
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS weeks_carried FROM {{daily_prices}})
)
WHERE grid_week <= last_week
QUALIFY collected_on = max(collected_on) OVER (PARTITION BY station_id, product, grid_week)
