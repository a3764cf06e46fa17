SELECT product_id, product_name, sum(total_price)::DECIMAL(18, 2) AS sales
FROM product_lines
WHERE contains(lower(product_name), 'whls')
GROUP BY 1, 2
