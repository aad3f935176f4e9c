SELECT *,
       100.0 * raizen / nullif(raizen + branca + vibra, 0) AS raizen_pct,
       100.0 * branca / nullif(raizen + branca + vibra, 0) AS branca_pct,
       100.0 * vibra / nullif(raizen + branca + vibra, 0) AS vibra_pct
FROM (
    SELECT state,
           count(station_id) FILTER (brand = 'RAIZEN') AS raizen,
           count(station_id) FILTER (brand = 'BRANCA') AS branca,
           count(station_id) FILTER (brand = 'VIBRA') AS vibra
    FROM {{station_dimension}}
    GROUP BY ALL
)
