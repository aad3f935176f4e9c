WITH careers AS (
    SELECT *, list(quarter_start) OVER (PARTITION BY state, station_id) AS active_in
    FROM (
        SELECT DISTINCT state, station_id,
               date_trunc('quarter', collected_on)::DATE AS quarter_start
        FROM {{typed_rows}}
        WHERE state IS NOT NULL AND station_id IS NOT NULL AND collected_on IS NOT NULL
    )
)
SELECT state, quarter_start, count(*) AS active,
       count(*) FILTER (quarter_start = list_min(active_in)) AS entered,
       count(*) FILTER (list_contains(active_in, (quarter_start - INTERVAL 3 MONTH)::DATE))
           AS stayed,
       active - entered - stayed AS returned,
       count(*) FILTER (quarter_start = list_max(active_in)) AS last_seen
FROM careers
GROUP BY state, quarter_start
