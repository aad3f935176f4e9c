WITH daily AS (
    SELECT station_id, collected_on, count(*) AS n,
           collected_on - lag(collected_on) OVER (PARTITION BY station_id ORDER BY collected_on)
               AS gap
    FROM {{typed_rows}}
    WHERE station_id IS NOT NULL AND collected_on IS NOT NULL
    GROUP BY station_id, collected_on
)
SELECT station_id, min(collected_on) AS first_date, max(collected_on) AS last_date,
       sum(n)::BIGINT AS row_count
FROM (
    SELECT *, count(*) FILTER (gap > 21) OVER (PARTITION BY station_id ORDER BY collected_on)
                  AS breaks
    FROM daily
)
GROUP BY station_id, breaks
