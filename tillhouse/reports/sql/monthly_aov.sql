SELECT month, orders, sales, sales / orders AS aov,
       avg(sales / orders) OVER (ORDER BY month NULLS FIRST ROWS 2 PRECEDING) AS moving_avg_aov
FROM month_totals
ORDER BY month NULLS FIRST
