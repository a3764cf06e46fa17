SELECT
    customer_type,
    sum(total_price)::DECIMAL(18, 2) AS sales,
    sum(total_price) / nullif(sum(sum(total_price)) OVER (), 0) AS sales_share,
    count(DISTINCT order_id) AS orders,
    sales / orders AS aov,
    count(DISTINCT customer_id) AS customers
FROM customer_lines
GROUP BY 1
