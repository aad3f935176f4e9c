WITH sides AS (
    SELECT product, month_start, sale_price, true AS is_own FROM {{priced_rows}}
    UNION ALL
    SELECT product, (month_start + INTERVAL 1 MONTH)::DATE, sale_price, false FROM {{priced_rows}}
), shares AS (
    SELECT product, month_start,
           count(*) FILTER (is_own) OVER whole AS row_count,
           count(*) FILTER (NOT is_own) OVER whole AS prev_row_count,
           count(*) FILTER (is_own) OVER so_far AS own_below,
           count(*) FILTER (NOT is_own) OVER so_far AS prev_below
    FROM sides
    WINDOW whole AS (PARTITION BY product, month_start),
           so_far AS (PARTITION BY product, month_start ORDER BY sale_price)
)
SELECT product, month_start, row_count, prev_row_count,
       max(abs(own_below / row_count - prev_below / prev_row_count)) AS ks_distance
FROM shares
WHERE row_count > 0 AND prev_row_count > 0
GROUP BY ALL
