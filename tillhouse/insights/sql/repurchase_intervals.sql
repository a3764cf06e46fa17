WITH purchases AS (
    SELECT customer_id, product_id,
           order_date - lag(order_date)
               OVER (PARTITION BY customer_id, product_id ORDER BY order_date) AS gap
    FROM counted_lines
    WHERE customer_id <> 'Unknown' AND product_id IS NOT NULL AND order_date IS NOT NULL
      AND total_price > 0
    GROUP BY customer_id, product_id, order_date
)
SELECT
    product_id,
    count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
    count(gap) AS gaps,
    avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days
FROM purchases
GROUP BY product_id
