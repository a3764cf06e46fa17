WITH running AS (
    SELECT customer_id, line_id, product_id,
           sum(total_price) OVER (PARTITION BY customer_id, product_id
                                  ORDER BY line_id)::DECIMAL(18, 2) AS running_sales
    FROM trade_lines
)
SELECT *
FROM running
WHERE running_sales > 75
QUALIFY line_id = min(line_id) OVER (PARTITION BY customer_id)
