WITH figures AS (
    SELECT customer_id, (DATE '2021-12-31' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS orders, sum(total_price)::DECIMAL(18, 2) AS revenue
    FROM counted_lines
    WHERE customer_id NOT IN ('Unknown', '100000001') AND order_date <= DATE '2021-12-31'
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM figures
