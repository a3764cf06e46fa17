SELECT count(*) AS lines, sum(total_price)::DECIMAL(18, 2) AS sales
FROM counted_lines
WHERE product_id IS NULL
HAVING count(*) > 0
