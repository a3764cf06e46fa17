SELECT order_id, product_id, quantity, total_price, count(*) AS scans, min(line_id) AS first_line_id,
       (sum(total_price) - total_price)::DECIMAL(18, 2) AS excess_sales
FROM pos_lines
WHERE order_id IS NOT NULL AND total_price IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
