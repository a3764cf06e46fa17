SELECT customer_id, count(*) AS orders, min(order_date) AS first_order,
       max(order_date) AS last_order, cohort_quarter
FROM sale_orders JOIN sale_customers USING (customer_id)
GROUP BY ALL
