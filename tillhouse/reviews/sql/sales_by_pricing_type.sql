SELECT pricing_type, sum(total_price)::DECIMAL(18, 2) AS sales
FROM product_lines
GROUP BY pricing_type
