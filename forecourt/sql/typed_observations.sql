-- Bronze rows and deliveries, typed. The three raw texts stay at hand as *_text.
SELECT *, year(collected_on)::INT AS year, month(collected_on)::INT AS month
FROM (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(collected_on, '\d\d/\d\d/\d{4}')
                         AND collected_on NOT LIKE '%0000'
                    THEN try_strptime(collected_on, '%d/%m/%Y')::DATE END AS collected_on,
               CASE WHEN regexp_full_match(sale_price, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')
                    THEN replace(sale_price, ',', '.')::DOUBLE END AS sale_price,
               CASE WHEN regexp_full_match(purchase_price, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')
                    THEN replace(purchase_price, ',', '.')::DOUBLE END AS purchase_price
           ),
           raw.collected_on AS date_text,
           raw.sale_price AS sale_text,
           raw.purchase_price AS purchase_text
    FROM (SELECT * FROM survey_rows UNION ALL BY NAME SELECT * FROM survey_updates) AS raw
)
