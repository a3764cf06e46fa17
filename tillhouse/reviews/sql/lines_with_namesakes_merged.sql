WITH merged AS (
    SELECT product_id AS previous_product_id,
           min(product_id) OVER (PARTITION BY product_name, subcategory_id) AS survivor
    FROM pos_products
    WHERE product_name IS NOT NULL AND subcategory_id IS NOT NULL
)
SELECT line_id, previous_product_id, survivor AS product_id
FROM pos_lines l JOIN merged ON previous_product_id = l.product_id
WHERE survivor <> previous_product_id
