WITH checks (constraint_name, checked_rows, violations) AS (
    SELECT 'pk_lines', count(*), count(*) - count(DISTINCT line_id) FROM product_lines
    UNION ALL
    SELECT 'pk_orders', count(*), count(*) - count(DISTINCT order_id) FROM sale_orders
    UNION ALL
    SELECT 'pk_customers', count(*), count(*) - count(DISTINCT customer_id) FROM sale_customers
    UNION ALL
    SELECT 'pk_products', count(*), count(*) - count(DISTINCT product_id) FROM revised_products
    UNION ALL
    SELECT 'pk_subcategories', count(*), count(*) - count(DISTINCT subcategory_id)
    FROM revised_subcategories
    UNION ALL
    SELECT 'pk_categories', count(*), count(*) - count(DISTINCT category_id) FROM revised_categories
    UNION ALL
    SELECT 'pk_locations', count(*), count(*) - count(DISTINCT location_id) FROM sites
    UNION ALL
    SELECT 'fk_lines_orders', count(*), count(child.order_id) - count(parent.order_id)
    FROM product_lines child LEFT JOIN sale_orders parent USING (order_id)
    UNION ALL
    SELECT 'fk_lines_products', count(*), count(child.product_id) - count(parent.product_id)
    FROM product_lines child LEFT JOIN revised_products parent USING (product_id)
    UNION ALL
    SELECT 'fk_products_subcategories', count(*),
           count(child.subcategory_id) - count(parent.subcategory_id)
    FROM revised_products child LEFT JOIN revised_subcategories parent USING (subcategory_id)
    UNION ALL
    SELECT 'fk_subcategories_categories', count(*),
           count(child.category_id) - count(parent.category_id)
    FROM revised_subcategories child LEFT JOIN revised_categories parent USING (category_id)
    UNION ALL
    SELECT 'fk_orders_customers', count(*), count(child.customer_id) - count(parent.customer_id)
    FROM sale_orders child LEFT JOIN sale_customers parent USING (customer_id)
    UNION ALL
    SELECT 'fk_orders_locations', count(*), count(child.location_id) - count(parent.location_id)
    FROM sale_orders child LEFT JOIN sites parent USING (location_id)
)
SELECT constraint_name, split_part(constraint_name, '_', 2) AS table_name, checked_rows, violations
FROM checks
