SELECT count(DISTINCT customer_id) AS customers, sum(total_price)::DECIMAL(18, 2) AS revenue,
       revenue / customers AS revenue_per_customer
FROM customer_lines
WHERE customer_type = 'Wholesale'
