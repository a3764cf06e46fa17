SELECT dayname(order_date) AS weekday, count(DISTINCT order_id) AS orders,
       sum(total_price)::DECIMAL(18, 2) AS sales
FROM customer_lines
WHERE customer_type = 'Wholesale'
GROUP BY 1
