SELECT customer_id, customer_type FROM sale_customers
