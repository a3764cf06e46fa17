SELECT m.month, sales, avg_daily_sales, orders, sum(pounds_sold)::DECIMAL(20, 4) AS pounds
FROM month_totals m JOIN product_lines l ON l.month IS NOT DISTINCT FROM m.month
GROUP BY ALL
ORDER BY m.month NULLS FIRST
