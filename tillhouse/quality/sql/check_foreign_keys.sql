WITH unmatched (relationship, child_id, missing_id) AS (
    SELECT 'lines_orders', line_id, order_id
    FROM pos_lines ANTI JOIN pos_orders USING (order_id)
    UNION ALL
    SELECT 'lines_products', line_id, product_id
    FROM pos_lines ANTI JOIN pos_products USING (product_id)
    UNION ALL
    SELECT 'products_subcategories', product_id, subcategory_id
    FROM pos_products ANTI JOIN pos_subcategories USING (subcategory_id)
    UNION ALL
    SELECT 'subcategories_categories', subcategory_id, category_id
    FROM pos_subcategories ANTI JOIN pos_categories USING (category_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
