SELECT month, sales,
       avg(sales) OVER (ORDER BY month NULLS FIRST ROWS 2 PRECEDING) AS moving_avg_sales
FROM month_totals
ORDER BY month NULLS FIRST
