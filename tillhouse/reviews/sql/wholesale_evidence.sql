SELECT customer_id, product_id, sum(total_price)::DECIMAL(18, 2) AS sale_amount
FROM trade_lines
GROUP BY 1, 2
HAVING sum(total_price) > 75
