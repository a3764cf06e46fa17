SELECT customer_id, cohort_month, cohort_quarter FROM sale_customers
