-- The weighted edges on which price leadership is ranked.
WITH rises AS (SELECT * FROM {{district_changes}} WHERE change > 0)
SELECT b.station_id AS follower, a.station_id AS leader, count(*) AS weight
FROM rises AS a JOIN rises AS b USING (state, city, district)
WHERE b.week_start = a.week_start + 7 AND a.station_id <> b.station_id
GROUP BY ALL
