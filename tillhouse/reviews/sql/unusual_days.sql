WITH days AS (
    SELECT order_date, sum(total_price)::DECIMAL(18, 2) AS sales,
           median(sum(total_price)::DECIMAL(19, 3)) OVER other_days AS usual
    FROM counted_lines
    WHERE order_date IS NOT NULL
    GROUP BY order_date, month
    WINDOW other_days AS (
        PARTITION BY month, dayofweek(order_date) ORDER BY order_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT order_date, sales, usual::DOUBLE AS usual_sales
FROM days
WHERE usual > 0 AND 2 * sales NOT BETWEEN usual AND 4 * usual
