SELECT month, sum(pounds_sold)::DECIMAL(20, 4) AS pounds,
       avg(sum(pounds_sold)) OVER (PARTITION BY month IS NULL ORDER BY month ROWS 2 PRECEDING)
           AS moving_avg_pounds
FROM product_lines
GROUP BY month
