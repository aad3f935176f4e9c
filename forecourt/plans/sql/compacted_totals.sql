-- What compaction must preserve. Its file counts are open.
SELECT year, month, count(*) AS row_count, count(DISTINCT station_id) AS stations,
       count(sale_price) AS priced_rows
FROM {{typed_observations}}
GROUP BY ALL
