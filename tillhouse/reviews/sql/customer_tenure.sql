SELECT customer_id, (max(order_date) - min(order_date) + 1)::INT AS days
FROM sale_orders
WHERE customer_id <> 'Unknown'
GROUP BY customer_id
