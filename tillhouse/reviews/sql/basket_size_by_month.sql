SELECT month, count(*) // count(DISTINCT order_id) AS lines_per_order,
       avg(total_price) AS sales_per_line
FROM counted_lines
GROUP BY month
