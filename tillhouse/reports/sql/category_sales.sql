SELECT
    grouping(category) = 1 AS is_total,
    category,
    sum(total_price)::DECIMAL(18, 2) AS sales,
    sales / (SELECT nullif(sum(total_price), 0) FROM product_lines) AS sales_share,
    sum(pounds_sold)::DECIMAL(20, 4) AS pounds,
    pounds / (SELECT nullif(sum(pounds_sold), 0) FROM product_lines) AS pounds_share
FROM product_lines
WHERE categorised
GROUP BY ROLLUP (category)
HAVING count(*) > 0
ORDER BY sales DESC, is_total DESC, category NULLS FIRST
