SELECT 'line_without_order' AS finding, line_id, order_id, product_id, total_price
FROM pos_lines WHERE order_id IS NULL
UNION ALL
SELECT 'line_without_amount', line_id, order_id, product_id, total_price
FROM pos_lines WHERE total_price IS NULL
UNION ALL
SELECT 'line_without_weight', line_id, order_id, product_id, total_price
FROM pos_lines WHERE line_id IN (SELECT line_id FROM product_lines WHERE pounds_sold IS NULL)
UNION ALL
SELECT 'order_without_id', NULL, NULL, NULL, NULL
FROM pos_orders WHERE order_id IS NULL
