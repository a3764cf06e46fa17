SELECT product_id, count(*) AS lines, sum(cost - total_price)::DECIMAL(18, 2) AS loss
FROM counted_lines
WHERE total_price > 0 AND cost > total_price
GROUP BY product_id
