SELECT
    product_name,
    subcategory,
    category,
    sum(total_price)::DECIMAL(18, 2) AS sales,
    sales / (SELECT nullif(sum(total_price), 0) FROM product_lines) AS sales_share,
    sum(pounds_sold)::DECIMAL(20, 4) AS pounds,
    pounds / (SELECT nullif(sum(pounds_sold), 0) FROM product_lines) AS pounds_share
FROM product_lines
WHERE pricing_type IS NOT NULL
GROUP BY product_name, subcategory, category
ORDER BY sales DESC, product_name NULLS FIRST, subcategory NULLS FIRST, category NULLS FIRST
LIMIT 20
