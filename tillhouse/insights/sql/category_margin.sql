SELECT
    ['category_year', 'category', 'year', 'total'][grouping(category_id, year) + 1] AS level,
    category_id,
    year,
    sum(total_price)::DECIMAL(18, 2) AS sales,
    sum(if(cost IS NULL, 0, total_price))::DECIMAL(18, 2) AS costed_sales,
    coalesce(sum(total_price - cost), 0)::DECIMAL(18, 2) AS margin,
    margin / nullif(costed_sales, 0) AS margin_rate
FROM imported_lines
GROUP BY CUBE (category_id, year)
HAVING count(*) > 0
