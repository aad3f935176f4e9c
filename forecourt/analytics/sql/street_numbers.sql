SELECT station_id, street,
       CASE WHEN regexp_full_match(street_number, '\s*[+-]?\d+\s*')
            THEN nullif(TRY_CAST(street_number AS INT), 0) END AS street_number,
       count(*) AS row_count
FROM survey_rows GROUP BY 1, 2, 3
