SELECT month, sales, avg_daily_sales
FROM month_totals
ORDER BY sales DESC, month NULLS FIRST
LIMIT 5
