SELECT year, grouping(year) = 1 AS is_total, count(DISTINCT order_id) AS orders,
       sum(-total_price)::DECIMAL(18, 2) AS refunded
FROM counted_lines
WHERE total_price < 0
GROUP BY ROLLUP (year)
HAVING count(*) > 0
