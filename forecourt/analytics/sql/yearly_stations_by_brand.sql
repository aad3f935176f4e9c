SELECT date_trunc('year', collected_on)::DATE AS year_start, brand,
       count(DISTINCT station_id) AS stations
FROM {{typed_rows}}
WHERE brand IN ('BRANCA', 'IPIRANGA', 'RAIZEN', 'VIBRA ENERGIA', 'PETROBRAS DISTRIBUIDORA S.A.')
GROUP BY ALL
ORDER BY year_start NULLS FIRST, brand
