SELECT category_id, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products
FROM product_lines
GROUP BY category_id
