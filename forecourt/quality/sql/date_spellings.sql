SELECT date_text AS raw_text, collected_on AS parsed_date, count(*) AS row_count
FROM {{typed_rows}} GROUP BY ALL
