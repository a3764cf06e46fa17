SELECT s.category_id AS from_category_id, l.category_id AS to_category_id,
       sum(total_price)::DECIMAL(18, 2) AS sales
FROM product_lines l LEFT JOIN pos_subcategories s ON s.subcategory_id = l.imported_subcategory_id
WHERE l.category_id IS DISTINCT FROM s.category_id
GROUP BY 1, 2
