SELECT station_id, state,
       row_number() OVER (PARTITION BY state ORDER BY sha256('audit|' || station_id))::INT
           AS draw_no,
       count(*) OVER (PARTITION BY state) AS state_stations,
       state_stations / ceil(state_stations / 10) AS weight
FROM {{station_dimension}}
WHERE station_id IS NOT NULL
QUALIFY draw_no <= ceil(state_stations / 10)
