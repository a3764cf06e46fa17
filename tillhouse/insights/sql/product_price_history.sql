WITH daily AS (
    SELECT product_id, order_date, product_price AS price
    FROM counted_lines
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND product_price IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date
                               ORDER BY count(*) DESC, product_price DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY order_date) AS run
    FROM daily
)
SELECT
    product_id,
    min(order_date) AS valid_from,
    lead(min(order_date)) OVER (PARTITION BY product_id ORDER BY min(order_date)) - 1 AS valid_to,
    price,
    count(*) AS selling_days
FROM runs
GROUP BY product_id, price, run
