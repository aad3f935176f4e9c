SELECT product, week_start, avg_price
FROM {{weekly_avg_price}}
WHERE week_start IS NOT NULL AND avg_price IS NOT NULL
QUALIFY week_start = max(week_start) OVER (PARTITION BY product)
