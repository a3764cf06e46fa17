SELECT
    subcategory,
    category,
    product_id,
    product_name,
    sum(pounds_sold)::DECIMAL(20, 4) AS pounds,
    pounds / (SELECT nullif(sum(pounds_sold), 0) FROM product_lines) AS pounds_share
FROM product_lines
WHERE categorised AND pricing_type = 'PerPound'
GROUP BY subcategory, category, product_id, product_name
ORDER BY pounds DESC NULLS LAST, product_id
LIMIT 20
