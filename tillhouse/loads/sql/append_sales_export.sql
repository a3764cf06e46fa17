SELECT order_id, 'stored' AS origin, order_date, count(total_price) AS lines,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS sales
FROM sale_orders LEFT JOIN pos_lines USING (order_id)
GROUP BY order_id, order_date
UNION ALL
SELECT order_id, 'export', first(order_date ORDER BY row_id), count(total_price),
       coalesce(sum(total_price), 0)::DECIMAL(18, 2)
FROM export_records ANTI JOIN sale_orders USING (order_id)
WHERE status = 'ok'
GROUP BY order_id
