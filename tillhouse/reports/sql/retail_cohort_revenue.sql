SELECT cohort_quarter, count(DISTINCT customer_id) AS customers,
       sum(total_price)::DECIMAL(18, 2) AS revenue, revenue / customers AS revenue_per_customer
FROM customer_lines
WHERE customer_type = 'Retail' AND customer_id NOT IN ('Unknown', '100000001')
GROUP BY cohort_quarter
ORDER BY cohort_quarter
