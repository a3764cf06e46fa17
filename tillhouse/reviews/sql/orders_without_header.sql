SELECT order_id, count(*) AS lines, sum(total_price)::DECIMAL(18, 2) AS sales
FROM pos_lines ANTI JOIN pos_orders USING (order_id)
WHERE order_id IS NOT NULL AND total_price IS NOT NULL
GROUP BY order_id
