WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT order_id) OVER () AS total FROM basket_items
),
sets (product_ids, order_ids, total) AS (
    SELECT []::BIGINT[], list(DISTINCT order_id), max(total) FROM items
    UNION ALL
    SELECT list_append(product_ids, product_id), list(order_id), total
    FROM (SELECT product_ids, unnest(order_ids) AS order_id FROM sets) JOIN items USING (order_id)
    WHERE coalesce(product_id > product_ids[-1], true)
    GROUP BY product_ids, product_id, total
    HAVING count(*) >= 10 AND count(*) * 1000 >= total
)
SELECT product_ids, len(product_ids)::INT AS set_size, len(order_ids) AS baskets,
       len(order_ids) / total AS support
FROM sets
WHERE len(product_ids) > 0
