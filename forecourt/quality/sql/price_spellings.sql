SELECT 'sale_price' AS column_name, sale_text AS raw_text, sale_price AS parsed_price,
       count(*) AS row_count
FROM {{typed_rows}} GROUP BY ALL
UNION ALL
SELECT 'purchase_price', purchase_text, purchase_price, count(*) FROM {{typed_rows}} GROUP BY ALL
