SELECT collected_on, date_trunc('week', collected_on)::DATE AS week_start,
       date_trunc('year', collected_on)::DATE AS year_start, count(*) AS row_count
FROM {{typed_rows}} GROUP BY ALL
