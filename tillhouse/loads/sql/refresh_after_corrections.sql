WITH changed_lines AS (
    SELECT * FROM pos_lines ANTI JOIN line_corrections USING (line_id)
    UNION ALL BY NAME
    SELECT line_id, order_id, product_id, quantity, total_price
    FROM line_corrections
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, correction_id DESC) = 1
        AND NOT voided
),
pos_lines AS (FROM changed_lines)
SELECT * FROM (
    $shared_relations
    SELECT order_date, customer_type, subcategory_id, category_id,
           sum(total_price)::DECIMAL(18, 2) AS sales, sum(pounds_sold)::DECIMAL(20, 4) AS pounds,
           count(*) AS lines, count(DISTINCT order_id) AS orders
    FROM product_lines JOIN sale_customers USING (customer_id)
    GROUP BY ALL
)
