SELECT state, city,
       first(city) OVER (
           PARTITION BY state, regexp_replace(trim(upper(strip_accents(city)), ' '), ' +', ' ', 'g')
           ORDER BY count(*) DESC, city
       ) AS canonical_city,
       count(*) AS row_count
FROM survey_rows
WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY state, city
