WITH centred AS (
    SELECT
        subcategory_id,
        product_id,
        ln(product_price) - avg(ln(product_price)) OVER own AS price,
        ln(quantity) - avg(ln(quantity)) OVER own AS demand
    FROM imported_lines
    WHERE quantity > 0 AND product_price > 0 AND subcategory_id IS NOT NULL
    WINDOW own AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT product_price) OVER own > 1
)
SELECT subcategory_id, count(*) AS lines, count(DISTINCT product_id) AS products,
       sum(price * demand) / sum(price * price) AS elasticity
FROM centred
GROUP BY subcategory_id
