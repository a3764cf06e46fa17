SELECT order_date, sum(total_price)::DECIMAL(18, 2) AS sales, count(*) AS lines,
       count(DISTINCT order_id) AS orders, sales / orders AS aov
FROM counted_lines
GROUP BY order_date
