SELECT month, sum(if(product_id = 2000, total_price, 0))::DECIMAL(18, 2) AS placeholder_sales,
       placeholder_sales / nullif(sum(total_price), 0) AS share
FROM product_lines
GROUP BY month
