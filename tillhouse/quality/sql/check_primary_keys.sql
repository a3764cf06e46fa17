WITH keys (table_name, key_value) AS (
    SELECT 'pos_lines', line_id FROM pos_lines
    UNION ALL SELECT 'pos_orders', order_id FROM pos_orders
    UNION ALL SELECT 'pos_products', product_id FROM pos_products
    UNION ALL SELECT 'pos_subcategories', subcategory_id FROM pos_subcategories
    UNION ALL SELECT 'pos_categories', category_id FROM pos_categories
    UNION ALL SELECT 'product_export', product_id FROM product_export
)
SELECT *, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count
FROM keys
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
