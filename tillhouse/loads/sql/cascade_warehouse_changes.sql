WITH lost_subcategories AS (
    SELECT subcategory_id FROM revised_subcategories SEMI JOIN revised_categories USING (category_id)
    WHERE category_id = 16
),
lost_products AS (FROM revised_products SEMI JOIN lost_subcategories USING (subcategory_id)),
new_cards AS (
    SELECT old_customer_id AS customer_id, arg_max(new_customer_id, replacement_id) AS new_id
    FROM card_replacements
    WHERE old_customer_id <> 'Unknown' AND new_customer_id <> 'Unknown'
    GROUP BY old_customer_id
),
cards AS (
    SELECT customer_id, coalesce(new_id, customer_id) AS card
    FROM sale_customers LEFT JOIN new_cards USING (customer_id)
    WHERE customer_id <> '100000001'
),
orders_left AS (
    FROM sale_orders JOIN cards USING (customer_id) WHERE location_id IS DISTINCT FROM 2
),
lines_left AS (
    SELECT line_id, order_id, product_id, total_price, card
    FROM counted_lines JOIN orders_left USING (order_id)
    WHERE coalesce(product_id, 2000) NOT IN (SELECT product_id FROM lost_products)
),
wholesale AS (
    SELECT card FROM lines_left JOIN imported_products USING (product_id)
    WHERE lower(category) IN ('whls_grocery', 'whls_selling supplies')
      AND product_id <> 86 AND card <> 'Unknown'
    GROUP BY card, product_id
    HAVING sum(total_price) > 75
),
numbered AS (
    SELECT 'lines' AS table_name, line_id AS id, order_id, coalesce(product_id, 2000) AS product_id
    FROM lines_left
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, order_id AS id, card AS customer_id, location_id FROM orders_left
    UNION ALL BY NAME
    SELECT 'products' AS table_name, product_id AS id, subcategory_id
    FROM revised_products ANTI JOIN lost_products USING (product_id)
    UNION ALL BY NAME
    SELECT 'subcategories' AS table_name, subcategory_id AS id, category_id
    FROM revised_subcategories ANTI JOIN lost_subcategories USING (subcategory_id)
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, category_id AS id FROM revised_categories WHERE id <> 16
    UNION ALL BY NAME
    SELECT 'locations' AS table_name, 1 AS id
),
changes AS (
    FROM (
        VALUES ('locations', 1, 11), ('categories', 3, 103), ('subcategories', 1, 201),
               ('products', 17, 0), ('orders', (SELECT min(order_id) FROM orders_left), 0)
    ) wanted (parent, old_id, new_id)
    SEMI JOIN numbered a ON a.table_name = parent AND a.id = old_id
    ANTI JOIN numbered b ON b.table_name = parent AND b.id = new_id
),
renumbering AS (SELECT map(list(parent || ' ' || old_id), list(new_id)) AS new_ids FROM changes)
SELECT
    table_name,
    coalesce(new_ids[table_name || ' ' || id], id)::TEXT AS row_key,
    coalesce(new_ids['orders ' || order_id], order_id) AS order_id,
    coalesce(new_ids['products ' || product_id], product_id) AS product_id,
    customer_id,
    coalesce(new_ids['locations ' || location_id], location_id)::SMALLINT AS location_id,
    coalesce(new_ids['subcategories ' || subcategory_id], subcategory_id) AS subcategory_id,
    coalesce(new_ids['categories ' || category_id], category_id) AS category_id
FROM numbered, renumbering
UNION ALL BY NAME
SELECT
    'customers' AS table_name,
    card AS row_key,
    if(card IN (FROM wholesale), 'Wholesale', 'Retail') AS customer_type,
    min(month) FILTER (card <> 'Unknown') AS cohort_month
FROM (SELECT DISTINCT card FROM cards) LEFT JOIN orders_left USING (card)
GROUP BY card
