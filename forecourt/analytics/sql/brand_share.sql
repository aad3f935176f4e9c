SELECT *, 100.0 * stations / nullif(sum(stations) OVER (), 0) AS share_pct
FROM {{stations_by_brand}}
