WITH weekdays AS (
    SELECT
        dayofweek(order_date) AS position,
        dayname(order_date) AS weekday,
        count(DISTINCT order_id) AS orders,
        sum(total_price)::DECIMAL(18, 2) AS sales,
        greatest(count(DISTINCT order_date), 1) AS days
    FROM customer_lines
    WHERE customer_type = 'Retail'
    GROUP BY 1, 2
)
SELECT weekday, orders, orders // days AS avg_daily_orders,
       sales, sales / days AS avg_daily_sales, sales / orders AS aov
FROM weekdays
ORDER BY position NULLS FIRST
