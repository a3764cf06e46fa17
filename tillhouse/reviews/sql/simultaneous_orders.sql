SELECT station, order_datetime, count(DISTINCT order_id) AS orders
FROM sale_orders JOIN pos_orders USING (order_id)
WHERE station IS NOT NULL AND order_datetime IS NOT NULL
GROUP BY 1, 2
HAVING orders > 1
