SELECT month, count(DISTINCT order_date) AS open_days, day(month) - open_days AS closed_days
FROM sale_orders
WHERE month IS NOT NULL
GROUP BY month
