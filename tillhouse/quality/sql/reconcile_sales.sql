WITH judged AS (
    SELECT line_id, order_id, total_price, CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN order_id NOT IN (SELECT order_id FROM sale_orders) THEN 'orphan'
        WHEN total_price IS NULL THEN 'no_amount'
        WHEN l.product_id IS NULL THEN 'no_product'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN NOT categorised THEN 'uncategorised'
        ELSE 'complete' END AS outcome
    FROM pos_lines l LEFT JOIN imported_products p ON p.product_id = l.product_id
)
SELECT outcome, count(line_id) AS lines, count(DISTINCT order_id) AS orders,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS sales
FROM unnest(['no_order_id', 'orphan', 'no_amount', 'no_product', 'unknown_product',
             'uncategorised', 'complete']) AS outcomes (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
