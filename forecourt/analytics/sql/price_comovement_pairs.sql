WITH changes AS (SELECT * FROM {{district_changes}} WHERE change IS NOT NULL)
SELECT state, city, district, a.station_id AS station_a, b.station_id AS station_b,
       count(*) AS shared_weeks, corr(a.change, b.change) AS correlation
FROM changes AS a JOIN changes AS b USING (state, city, district, week_start)
WHERE a.station_id < b.station_id
GROUP BY ALL
HAVING shared_weeks >= 12 AND count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1
   AND round(correlation, 6) >= 0.6
