WITH weighed AS (
    SELECT
        coalesce(l.product_id, 2000) AS product_id,
        product_name,
        total_price,
        TRY_CAST(CASE WHEN pricing_type = 'Each' THEN 0 ELSE
            sign(total_price) * sign(price_each) * 0.0001 * (
                (abs(total_price * 100)::BIGINT * 20000 + abs(price_each * 100)::BIGINT)
                // nullif(abs(price_each * 100)::BIGINT * 2, 0))
        END AS DECIMAL(10, 4)) AS pounds_sold
    FROM pos_lines l LEFT JOIN revised_products p ON p.product_id = coalesce(l.product_id, 2000)
    WHERE order_id IS NOT NULL AND total_price IS NOT NULL
)
SELECT product_id, product_name, count(*) AS lines, sum(total_price)::DECIMAL(18, 2) AS sales,
       sum(pounds_sold)::DECIMAL(20, 4) AS pounds
FROM weighed
GROUP BY ALL
