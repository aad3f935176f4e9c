SELECT brand, count(station_id) AS stations
FROM {{station_dimension}}
WHERE brand IN ('BRANCA', 'IPIRANGA', 'RAIZEN', 'VIBRA ENERGIA', 'PETROBRAS DISTRIBUIDORA S.A.')
GROUP BY ALL
