SELECT brand, product, month_start, count(*) AS row_count,
       count(*) FILTER (purchase_price > 0) AS costed_rows,
       avg(sale_price) FILTER (purchase_price > 0) AS avg_sale,
       avg(purchase_price) FILTER (purchase_price > 0) AS avg_purchase,
       median(sale_price - purchase_price) FILTER (purchase_price > 0) AS median_margin,
       count(*) FILTER (sale_price < purchase_price) AS loss_rows
FROM {{priced_rows}}
WHERE brand IS NOT NULL
GROUP BY ALL
