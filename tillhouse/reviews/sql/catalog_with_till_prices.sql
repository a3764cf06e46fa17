WITH charged AS (
    SELECT product_id,
           first(product_price ORDER BY order_date DESC NULLS LAST, line_id DESC) AS last_price
    FROM counted_lines
    WHERE product_price > 0
    GROUP BY product_id
)
SELECT product_id, product_name, coalesce(last_price, price_each) AS price_each
FROM pos_products LEFT JOIN charged USING (product_id)
