SELECT month, count(*) AS orders,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM counted_lines)) AS empty_orders
FROM sale_orders
GROUP BY month
