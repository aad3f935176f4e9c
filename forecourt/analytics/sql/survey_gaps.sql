WITH gaps AS (
    SELECT *, collected_on - lag(collected_on) OVER (
                  PARTITION BY station_id, product ORDER BY collected_on
              ) AS gap
    FROM (SELECT DISTINCT station_id, product, collected_on FROM {{typed_rows}})
    WHERE station_id IS NOT NULL AND product IS NOT NULL AND collected_on IS NOT NULL
)
SELECT station_id, product, count(*) AS visits, max(collected_on) AS last_date,
       median(gap) AS median_gap, max(gap)::INT AS max_gap,
       count(*) FILTER (gap > 28) AS long_gaps,
       (max(max(collected_on)) OVER () - max(collected_on))::INT AS days_stale
FROM gaps
GROUP BY station_id, product
