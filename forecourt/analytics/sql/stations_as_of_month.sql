WITH seen AS (
    SELECT DISTINCT station_id, collected_on, state, brand FROM {{typed_rows}}
    WHERE station_id IS NOT NULL AND collected_on IS NOT NULL
), standing AS (
    SELECT *
    FROM (SELECT DISTINCT last_day(collected_on) AS month_end FROM seen)
    JOIN seen ON collected_on <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, station_id ORDER BY collected_on DESC, brand, state
    ) = 1
)
SELECT month_end, state, brand, count(*) AS stations,
       count(*) FILTER (last_day(collected_on) = month_end) AS seen_in_month
FROM standing
GROUP BY month_end, state, brand
