SELECT brand, year_start, stations
FROM {{yearly_stations_by_brand}}
QUALIFY year_start = max(year_start) OVER (PARTITION BY brand)
