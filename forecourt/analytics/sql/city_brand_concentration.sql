WITH competitors AS (
    SELECT state, city, brand, count(*) AS size,
           100.0 * count(*) / sum(count(*)) OVER (PARTITION BY state, city) AS share
    FROM {{station_dimension}}
    WHERE station_id IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND brand IS NOT NULL
    GROUP BY state, city, brand, CASE WHEN brand = 'BRANCA' THEN station_id END
)
SELECT state, city, sum(size)::BIGINT AS stations, count(*) FILTER (brand = 'BRANCA') AS unbranded,
       sum(share * share) AS hhi,
       first(brand ORDER BY size DESC, brand) FILTER (brand <> 'BRANCA') AS top_brand
FROM competitors
GROUP BY ALL
