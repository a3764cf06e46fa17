SELECT year, day(order_date)::INT AS day_of_month,
       sum(total_price) / count(DISTINCT order_date) AS avg_sales
FROM counted_lines
WHERE order_date IS NOT NULL
GROUP BY 1, 2
