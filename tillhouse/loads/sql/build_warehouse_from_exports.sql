WITH kept AS (FROM export_records WHERE status = 'ok'),
-- Every product gets a subcategory and a category of its own, under a number that no rule names.
listed AS (
    SELECT *, -row_number() OVER (ORDER BY product_id) AS own_id
    FROM listed_products WHERE product_id <> 2000
),
usable_rules AS (SELECT * REPLACE (NULL::BIGINT AS subcategory_id) FROM product_rules),
no_edits AS (FROM catalog_edits WHERE false),
pos_orders AS (
    SELECT order_id, customer_id, order_date, order_time
    FROM kept QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
),
pos_lines AS (SELECT row_id, order_id, product_id, total_price FROM kept),
pos_products AS (SELECT product_id, product_name, price_each, own_id AS subcategory_id FROM listed),
pos_subcategories AS (SELECT own_id AS subcategory_id, subcategory, own_id AS category_id FROM listed),
pos_categories AS (SELECT own_id AS category_id, category FROM listed),
product_rules AS (FROM usable_rules),
catalog_edits AS (FROM no_edits)
SELECT * FROM (
    $shared_relations
    SELECT row_id, order_id, order_date, location_id, customer_id, customer_type, cohort_month,
           product_id, subcategory, category, total_price AS sale_amount, pounds_sold
    FROM product_lines JOIN sale_customers USING (customer_id)
)
