SELECT customer_id, count(*) AS orders FROM sale_orders GROUP BY customer_id
