SELECT state, product, count(*) AS row_count, regr_slope(sale_price, purchase_price) AS slope,
       regr_intercept(sale_price, purchase_price) AS intercept,
       CASE WHEN count(DISTINCT sale_price) > 1 THEN regr_r2(sale_price, purchase_price) END
           AS r_squared
FROM {{typed_rows}}
WHERE state IS NOT NULL AND product IS NOT NULL AND purchase_price > 0
  AND sale_price BETWEEN purchase_price / 2 AND purchase_price * 2
GROUP BY state, product
HAVING count(*) >= 30 AND count(DISTINCT purchase_price) > 1
