SELECT 'lines' AS table_name, count(*) AS row_count, count(DISTINCT line_id) AS key_count,
       sum(total_price)::DECIMAL(18, 2) AS sales
FROM counted_lines
UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id), NULL FROM sale_orders
UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id), NULL FROM sale_customers
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id), NULL FROM revised_products
UNION ALL SELECT 'subcategories', count(*), count(DISTINCT subcategory_id), NULL
          FROM revised_subcategories
UNION ALL SELECT 'categories', count(*), count(DISTINCT category_id), NULL FROM revised_categories
UNION ALL SELECT 'locations', count(*), count(DISTINCT location_id), NULL FROM sites
