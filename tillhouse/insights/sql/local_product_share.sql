SELECT
    month,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (local_product) AS local_orders,
    sum(total_price)::DECIMAL(18, 2) AS sales,
    sum(if(local_product, total_price, 0))::DECIMAL(18, 2) AS local_sales,
    local_sales / nullif(sales, 0) AS local_share
FROM product_lines
GROUP BY month
ORDER BY month NULLS FIRST
