SELECT sites.*, min(order_date) AS first_order, max(order_date) AS last_order
FROM sites LEFT JOIN sale_orders USING (location_id)
GROUP BY ALL
