SELECT
    order_date,
    customer_type,
    subcategory_id,
    category_id,
    sum(total_price)::DECIMAL(18, 2) AS sales,
    sum(pounds_sold)::DECIMAL(20, 4) AS pounds,
    count(*) AS lines,
    count(DISTINCT order_id) AS orders
FROM product_lines JOIN sale_customers USING (customer_id)
GROUP BY ALL
