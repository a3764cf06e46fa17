SELECT order_id, order_date, customer_id, count(*) AS lines,
       sum(total_price)::DECIMAL(18, 2) AS sales
FROM counted_lines
GROUP BY ALL
ORDER BY sales DESC, order_id
LIMIT 20
