SELECT *, 100.0 * switches / sum(switches) OVER (PARTITION BY year, from_brand) AS share_pct
FROM (
    SELECT year(switch_date)::INT AS year, from_brand, to_brand, count(*) AS switches,
           count(DISTINCT station_id) AS stations
    FROM {{brand_switches}}
    GROUP BY ALL
)
