SELECT category, customer_type, sum(total_price)::DECIMAL(18, 2) AS sales
FROM product_lines JOIN sale_customers USING (customer_id)
WHERE categorised
GROUP BY 1, 2
