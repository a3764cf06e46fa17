SELECT orders, count(*) AS customers
FROM (SELECT count(*) AS orders FROM sale_orders WHERE customer_id <> 'Unknown' GROUP BY customer_id)
GROUP BY orders
