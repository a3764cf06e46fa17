SELECT s.subcategory_id, s.subcategory, s.category_id, c.category, count(p.product_id) AS products
FROM revised_subcategories s
LEFT JOIN revised_categories c USING (category_id)
LEFT JOIN moved_products p USING (subcategory_id)
GROUP BY ALL
