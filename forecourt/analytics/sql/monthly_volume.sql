SELECT year, month, count(*) AS row_count FROM {{typed_rows}} GROUP BY ALL
