WITH reduced AS (
    SELECT DISTINCT station_id, regexp_replace(postal_code, '[^0-9]', '', 'g') AS code,
           regexp_replace(upper(strip_accents(station_name)), '[^A-Z0-9]', '', 'g') AS name
    FROM survey_rows
)
SELECT a.station_id AS station_a, b.station_id AS station_b,
       min(levenshtein(a.name, b.name))::INT AS distance
FROM reduced AS a JOIN reduced AS b USING (code)
WHERE a.station_id < b.station_id AND code <> '' AND a.name <> '' AND b.name <> ''
GROUP BY ALL
HAVING distance <= 3
