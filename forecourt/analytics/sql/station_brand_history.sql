WITH daily AS (
    SELECT station_id, collected_on, min(brand) AS brand FROM {{typed_rows}}
    WHERE station_id IS NOT NULL AND brand IS NOT NULL AND collected_on IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT *, lag(collected_on) OVER visits AS day_before,
           max(collected_on) OVER (PARTITION BY station_id) AS final_day
    FROM daily
    WINDOW visits AS (PARTITION BY station_id ORDER BY collected_on)
    QUALIFY brand IS DISTINCT FROM lag(brand) OVER visits
)
SELECT station_id, (row_number() OVER runs)::INT AS version_no, brand, collected_on AS valid_from,
       lead(collected_on) OVER runs AS valid_to,
       coalesce(lead(day_before) OVER runs, final_day) AS last_seen,
       lead(collected_on) OVER runs IS NULL AS is_current
FROM starts
WINDOW runs AS (PARTITION BY station_id ORDER BY collected_on)
