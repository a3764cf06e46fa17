WITH lost_categories AS (
    SELECT category_id FROM pos_categories WHERE lower(category) IN ('events', 'gift card')
),
lost_subcategories AS (
    SELECT subcategory_id FROM pos_subcategories WHERE category_id IN (FROM lost_categories)
),
lost_products AS (
    SELECT product_id FROM pos_products WHERE subcategory_id IN (FROM lost_subcategories)
),
lost_orders AS (
    SELECT order_id FROM sale_orders WHERE customer_id = '100000001'
)
SELECT 'pos_categories' AS table_name, category_id AS deleted_id FROM lost_categories
UNION ALL SELECT 'pos_subcategories', * FROM lost_subcategories
UNION ALL SELECT 'pos_products', * FROM lost_products
UNION ALL SELECT 'pos_orders', * FROM lost_orders
UNION ALL SELECT 'pos_lines', line_id FROM pos_lines
          WHERE product_id IN (FROM lost_products) OR order_id IN (FROM lost_orders)
