WITH new_records AS (
    SELECT * FROM export_records ANTI JOIN sale_orders USING (order_id) WHERE status = 'ok'
),
changed_orders AS (
    SELECT order_id, customer_id, order_date, order_time FROM pos_orders
    UNION ALL
    SELECT order_id, customer_id, order_date, order_time
    FROM new_records QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
),
changed_lines AS (
    SELECT order_id, product_id, total_price FROM counted_lines
    UNION ALL
    SELECT order_id, product_id, total_price FROM new_records
),
changed_products AS (
    SELECT product_id, subcategory_id, coalesce(new.price_each, old.price_each) AS price_each,
           if(old.product_id IS NULL, new.product_name, old.product_name) AS product_name
    FROM pos_products old FULL JOIN listed_products new USING (product_id)
),
pos_orders AS (FROM changed_orders),
pos_lines AS (FROM changed_lines),
pos_products AS (FROM changed_products)
SELECT * FROM (
    $shared_relations
    SELECT order_id, product_id, order_date, location_id, customer_id, customer_type, cohort_month,
           p.subcategory_id, p.pricing_type, p.local_product, count(order_id) AS lines,
           sum(total_price)::DECIMAL(18, 2) AS sales, sum(pounds_sold)::DECIMAL(20, 4) AS pounds
    FROM product_lines
    JOIN sale_customers USING (customer_id)
    FULL JOIN revised_products p USING (product_id)
    GROUP BY ALL
)
