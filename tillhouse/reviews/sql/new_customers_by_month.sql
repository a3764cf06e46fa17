SELECT cohort_month AS month, count(*) AS new_customers
FROM sale_customers
WHERE customer_id <> 'Unknown'
GROUP BY 1
