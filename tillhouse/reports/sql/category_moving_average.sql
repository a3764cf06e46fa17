SELECT *, avg(sales) OVER recent AS moving_avg_sales
FROM (
    SELECT category, month, sum(total_price)::DECIMAL(18, 2) AS sales
    FROM product_lines
    WHERE lower(category) IN ('grocery', 'body care', 'local love')
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY category ORDER BY month NULLS FIRST ROWS 2 PRECEDING)
ORDER BY category, month NULLS FIRST
