SELECT 'orders' AS table_name, count(*) AS delivered, count(DISTINCT order_id) AS kept
FROM pos_orders
UNION ALL
SELECT 'lines', count(*), (SELECT count(*) FROM counted_lines) FROM pos_lines
