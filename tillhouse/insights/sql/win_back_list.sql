WITH known AS (
    SELECT *, sum(total_price) OVER (PARTITION BY customer_id, product_id) AS on_product
    FROM counted_lines
    WHERE customer_id <> 'Unknown' AND order_date <= DATE '2021-12-31'
)
SELECT
    customer_id,
    count(DISTINCT order_date) AS visit_days,
    max(order_date) AS last_visit,
    (DATE '2021-12-31' - max(order_date))::INT AS days_away,
    sum(total_price)::DECIMAL(18, 2) AS revenue,
    first(product_id ORDER BY on_product DESC, product_id) FILTER (product_id IS NOT NULL)
        AS favourite_product_id
FROM known
GROUP BY customer_id
HAVING visit_days >= 3 AND days_away > 90
   AND days_away * (visit_days - 1) > 3 * (max(order_date) - min(order_date))
