SELECT
    grouping(year) = 1 AS is_total,
    year,
    sum(total_price)::DECIMAL(18, 2) AS sales,
    sum(pounds_sold)::DECIMAL(20, 4) AS pounds,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT product_id) AS products,
    count(DISTINCT line_id) AS lines,
    sales / orders AS aov
FROM product_lines
GROUP BY ROLLUP (year)
HAVING count(*) > 0
ORDER BY is_total DESC, year NULLS FIRST
