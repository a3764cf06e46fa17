SELECT line_id, order_id, order_date, location_id, customer_id, customer_type, cohort_month,
       product_id, subcategory_id, category_id, total_price AS sale_amount, pounds_sold
FROM product_lines JOIN sale_customers USING (customer_id)
