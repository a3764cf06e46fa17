-- The relations that the jobs' SQL statements have in common, under the default policy.
-- DuckDB divides decimals as doubles, so every rounded quotient is worked out in whole numbers.
WITH sale_orders AS (
    SELECT DISTINCT
        order_id,
        coalesce(customer_id, 'Unknown') AS customer_id,
        order_date,
        order_time,
        CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN order_date + TRY_CAST(order_time AS TIME) END AS order_datetime,
        (1 + (order_date > DATE '2021-09-19')::INT)::SMALLINT AS location_id,
        year(order_date)::INT AS year,
        last_day(order_date) AS month
    FROM pos_orders
    WHERE order_id IS NOT NULL
),
sites (location_id, location_name, sqft) AS (
    VALUES (1::SMALLINT, 'First site', 800), (2::SMALLINT, 'Second site', 1200)
),
counted_lines AS (
    SELECT * FROM pos_lines JOIN sale_orders USING (order_id) WHERE total_price IS NOT NULL
),
imported_products AS (
    SELECT p.*, s.subcategory, s.category_id, c.category, c.category_id IS NOT NULL AS categorised
    FROM pos_products p
    LEFT JOIN pos_subcategories s ON s.subcategory_id = p.subcategory_id
    LEFT JOIN pos_categories c ON c.category_id = s.category_id
),
imported_lines AS (
    SELECT l.*, p.subcategory_id, p.category_id
    FROM counted_lines l LEFT JOIN imported_products p USING (product_id)
),
trade_lines AS (
    SELECT l.*
    FROM counted_lines l JOIN imported_products p USING (product_id)
    WHERE lower(category) IN ('whls_grocery', 'whls_selling supplies')
      AND product_id <> 86 AND customer_id <> 'Unknown'
),
sale_customers AS (
    SELECT
        customer_id,
        CASE WHEN customer_id IN (SELECT customer_id FROM trade_lines
                                  GROUP BY customer_id, product_id HAVING sum(total_price) > 75)
             THEN 'Wholesale' ELSE 'Retail' END AS customer_type,
        min(month) AS cohort_month,
        coalesce(min(year) || '-Q' || quarter(min(month)), 'AssignCohort') AS cohort_quarter
    FROM sale_orders
    WHERE customer_id <> 'Unknown'
    GROUP BY customer_id
    UNION ALL
    SELECT 'Unknown', 'Retail', NULL, NULL
),
customer_lines AS (
    SELECT * FROM counted_lines JOIN sale_customers USING (customer_id)
),
revised_categories AS (
    SELECT category_id, first(category ORDER BY edit_id DESC NULLS LAST) AS category
    FROM (
        SELECT category_id, category, NULL AS edit_id FROM pos_categories
        UNION ALL
        SELECT category_id, new_name, edit_id FROM catalog_edits
        WHERE kind = 'name_category' AND category_id IS NOT NULL AND new_name IS NOT NULL
    )
    GROUP BY category_id
),
named_subcategories AS (
    SELECT
        subcategory_id,
        first(subcategory ORDER BY edit_id DESC NULLS LAST) AS subcategory,
        max(category_id) AS category_id
    FROM (
        SELECT subcategory_id, subcategory, category_id, NULL AS edit_id FROM pos_subcategories
        UNION ALL
        SELECT subcategory_id, new_name, NULL, edit_id FROM catalog_edits
        WHERE kind = 'name_subcategory' AND subcategory_id IS NOT NULL AND new_name IS NOT NULL
    )
    GROUP BY subcategory_id
),
moved_subcategories AS (
    SELECT s.* REPLACE (coalesce((
        SELECT arg_max(e.to_category_id, e.edit_id) FROM catalog_edits e
        WHERE kind = 'move_subcategory' AND e.subcategory_id = s.subcategory_id
          AND e.to_category_id IS NOT NULL
    ), s.category_id) AS category_id)
    FROM named_subcategories s
),
revised_subcategories AS (
    SELECT s.* REPLACE (coalesce((
        SELECT arg_max(e.to_category_id, e.edit_id) FROM catalog_edits e
        WHERE kind = 'merge_category' AND e.category_id = s.category_id
          AND e.to_category_id IS NOT NULL
    ), s.category_id) AS category_id)
    FROM moved_subcategories s
),
all_products AS (
    SELECT product_id, product_name, subcategory_id, price_each
    FROM pos_products WHERE product_id <> 2000
    UNION ALL
    SELECT 2000, 'No Product', 26, NULL
),
product_flags AS (
    SELECT DISTINCT p.product_id, r.flag
    FROM all_products p
    LEFT JOIN pos_subcategories s ON s.subcategory_id = p.subcategory_id
    LEFT JOIN pos_categories c ON c.category_id = s.category_id
    JOIN product_rules r
      ON lower(r.category) = lower(c.category)
      OR r.subcategory_id = p.subcategory_id
      OR contains(lower(p.product_name), lower(r.name_text))
      OR p.product_id BETWEEN r.first_product_id AND r.last_product_id
),
moved_products AS (
    SELECT
        p.product_id,
        p.product_name,
        p.price_each,
        p.subcategory_id AS imported_subcategory_id,
        coalesce(
            (SELECT arg_max(e.to_subcategory_id, e.edit_id) FROM catalog_edits e
             WHERE kind = 'move_product' AND e.product_id = p.product_id
               AND e.to_subcategory_id IS NOT NULL),
            (SELECT arg_max(e.to_subcategory_id, e.edit_id) FROM catalog_edits e
             WHERE kind = 'move_named' AND e.subcategory_id = p.subcategory_id
               AND contains(lower(p.product_name), lower(e.name_text))
               AND e.to_subcategory_id IS NOT NULL),
            p.subcategory_id
        ) AS subcategory_id
    FROM all_products p
),
revised_products AS (
    SELECT
        p.*,
        CASE WHEN p.product_id = 2000
               OR p.product_id IN (SELECT product_id FROM product_flags WHERE flag = 'each')
             THEN 'Each' ELSE 'PerPound' END AS pricing_type,
        p.product_id IN (SELECT product_id FROM product_flags WHERE flag = 'local')
            OR coalesce(m.category_id = 8, false) AS local_product,
        s.subcategory,
        s.category_id,
        c.category,
        c.category_id IS NOT NULL AS categorised
    FROM moved_products p
    LEFT JOIN moved_subcategories m ON m.subcategory_id = p.subcategory_id
    LEFT JOIN revised_subcategories s ON s.subcategory_id = p.subcategory_id
    LEFT JOIN revised_categories c ON c.category_id = s.category_id
),
product_lines AS (
    SELECT
        l.* REPLACE (coalesce(l.product_id, 2000) AS product_id),
        p.* EXCLUDE (product_id),
        TRY_CAST(CASE WHEN pricing_type = 'Each' THEN 0 ELSE
            sign(total_price) * sign(price_each) * 0.0001 * (
                (abs(total_price * 100)::BIGINT * 20000 + abs(price_each * 100)::BIGINT)
                // nullif(abs(price_each * 100)::BIGINT * 2, 0))
        END AS DECIMAL(10, 4)) AS pounds_sold
    FROM counted_lines l
    LEFT JOIN revised_products p ON p.product_id = coalesce(l.product_id, 2000)
),
month_totals AS (
    SELECT
        month,
        sum(total_price)::DECIMAL(18, 2) AS sales,
        count(DISTINCT order_id) AS orders,
        (sign(sum(total_price)) * 0.01
            * ((abs(sum(total_price) * 200)::BIGINT + day(month)) // (2 * day(month)))
        )::DECIMAL(18, 2) AS avg_daily_sales
    FROM counted_lines
    GROUP BY month
),
basket_items AS (
    SELECT DISTINCT order_id, product_id
    FROM counted_lines WHERE product_id IS NOT NULL AND total_price > 0
),
export_cells AS (
    SELECT
        row_id,
        file_name,
        [nullif(regexp_replace(cell, '^ +| +$', '', 'g'), '')
         FOR cell IN string_split(raw_line, ',')] AS cell
    FROM sales_export
    WHERE NOT starts_with(raw_line, 'order_date,')
),
export_values AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(cell[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date,
        cell[2] AS order_time,
        TRY_CAST(regexp_extract(cell[3], '^\d+$') AS BIGINT) AS order_id,
        cell[4] AS customer_id,
        TRY_CAST(regexp_extract(cell[5], '^\d+$') AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(cell[6], '^-?\d+(\.\d+)?$') AS DECIMAL(10, 4)) AS quantity,
        TRY_CAST(regexp_extract(cell[7], '^-?\d+(\.\d+)?$') AS DECIMAL(8, 2)) AS product_price,
        TRY_CAST(regexp_extract(cell[8], '^-?\d+(\.\d+)?$') AS DECIMAL(8, 2)) AS cost,
        TRY_CAST(regexp_extract(cell[9], '^-?\d+(\.\d+)?$') AS DECIMAL(8, 2)) AS total_price
    FROM export_cells
    WHERE len(cell) = 9
),
well_formed_records AS (
    SELECT * EXCLUDE (cell, file_name)
    FROM export_values
    WHERE list_count(cell) = list_count([
              order_date::TEXT, order_time, order_id::TEXT, customer_id, product_id::TEXT,
              quantity::TEXT, product_price::TEXT, cost::TEXT, total_price::TEXT])
      AND coalesce(year(order_date), 1) > 0
),
export_records AS (
    SELECT
        e.row_id,
        e.file_name,
        CASE WHEN len(e.cell) <> 9 THEN 'bad_shape'
             WHEN r.row_id IS NULL THEN 'bad_value'
             WHEN r.order_id IS NULL THEN 'no_order'
             ELSE 'ok' END AS status,
        r.* EXCLUDE (row_id)
    FROM export_cells e LEFT JOIN well_formed_records r ON r.row_id = e.row_id
),
listed_products AS (
    SELECT
        product_id,
        nullif(regexp_replace(
            COLUMNS(['product_name', 'subcategory', 'category']), '^ +| +$', '', 'g'), ''),
        TRY_CAST(regexp_extract(
            regexp_replace(COLUMNS(['cost', 'price_each']), '^ +| +$|[$,]', '', 'g'),
            '^-?\d+(\.\d+)?$') AS DECIMAL(8, 2))
    FROM product_export
    WHERE product_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id)
)
