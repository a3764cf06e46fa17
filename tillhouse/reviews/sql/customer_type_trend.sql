SELECT customer_type, month, sum(total_price)::DECIMAL(18, 2) AS sales,
       avg(sum(total_price)) OVER recent AS moving_avg_sales
FROM customer_lines
GROUP BY 1, 2
WINDOW recent AS (PARTITION BY customer_type, month IS NULL ORDER BY month ROWS 2 PRECEDING)
