SELECT product_id, min(order_date) AS first_sold, max(order_date) AS last_sold
FROM product_lines
GROUP BY product_id
