SELECT state, unnest(['RAIZEN', 'BRANCA', 'VIBRA']) AS brand,
       unnest([raizen, branca, vibra]) AS stations,
       unnest([raizen_pct, branca_pct, vibra_pct]) AS share_pct
FROM {{state_brand_matrix}}
