SELECT *, sales / orders AS aov,
       avg(sales / orders) OVER (ORDER BY month NULLS FIRST ROWS 2 PRECEDING) AS moving_avg_aov
FROM (
    SELECT month, count(DISTINCT order_id) AS orders, sum(total_price)::DECIMAL(18, 2) AS sales
    FROM customer_lines
    WHERE customer_type = 'Retail'
    GROUP BY month
)
ORDER BY month NULLS FIRST
