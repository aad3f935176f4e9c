-- Typed rows with a product, a date and a sale price above 0.
SELECT *,
       date_trunc('week', collected_on)::DATE AS week_start,
       date_trunc('month', collected_on)::DATE AS month_start
FROM {{typed_rows}}
WHERE product IS NOT NULL AND collected_on IS NOT NULL AND sale_price > 0
