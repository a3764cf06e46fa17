SELECT
    product_id,
    year,
    count(*) AS lines,
    sum(pounds_sold)::DECIMAL(20, 4) AS derived_pounds,
    sum(quantity)::DECIMAL(20, 4) AS till_pounds,
    derived_pounds / till_pounds - 1 AS drift
FROM product_lines
WHERE year IS NOT NULL AND quantity > 0 AND pricing_type = 'PerPound' AND pounds_sold IS NOT NULL
GROUP BY 1, 2
HAVING 20 * abs(sum(pounds_sold) - sum(quantity)) > sum(quantity)
