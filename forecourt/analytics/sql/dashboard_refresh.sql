SELECT 'weekly_avg_price' AS panel, week_start AS period_start, NULL::VARCHAR AS state,
       product AS label, avg_price AS amount, NULL::DOUBLE AS share_pct
FROM {{weekly_avg_price}}
UNION ALL
SELECT 'latest_weekly_price', week_start, NULL, product, avg_price, NULL
FROM {{latest_weekly_price}}
UNION ALL
SELECT 'yearly_stations_by_brand', year_start, NULL, brand, stations, NULL
FROM {{yearly_stations_by_brand}}
UNION ALL
SELECT 'latest_yearly_stations', year_start, NULL, brand, stations, NULL
FROM {{latest_yearly_stations}}
UNION ALL
SELECT 'stations_by_state', NULL, state, NULL, stations, NULL FROM {{stations_by_state}}
UNION ALL
SELECT 'brand_share', NULL, NULL, brand, stations, share_pct FROM {{brand_share}}
UNION ALL
SELECT 'state_brand_matrix', NULL, state, brand, stations, share_pct FROM {{state_brand_share}}
