SELECT 'pos_lines' AS table_name, count(*) AS row_count FROM pos_lines
UNION ALL SELECT 'pos_orders', count(*) FROM pos_orders
UNION ALL SELECT 'pos_products', count(*) FROM pos_products
UNION ALL SELECT 'pos_subcategories', count(*) FROM pos_subcategories
UNION ALL SELECT 'pos_categories', count(*) FROM pos_categories
UNION ALL SELECT 'product_rules', count(*) FROM product_rules
UNION ALL SELECT 'catalog_edits', count(*) FROM catalog_edits
UNION ALL SELECT 'sales_export', count(*) FROM sales_export
UNION ALL SELECT 'product_export', count(*) FROM product_export
UNION ALL SELECT 'line_corrections', count(*) FROM line_corrections
UNION ALL SELECT 'card_replacements', count(*) FROM card_replacements
