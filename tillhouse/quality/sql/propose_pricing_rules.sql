WITH sold AS (
    SELECT product_id, pricing_type, count(*) AS lines,
           count(*) FILTER (quantity % 1 = 0) AS whole_lines,
           sum(total_price)::DECIMAL(18, 2) AS sales
    FROM product_lines
    WHERE quantity > 0 AND product_id <> 2000
    GROUP BY ALL
)
SELECT product_id, pricing_type, if(2 * whole_lines > lines, 'Each', 'PerPound') AS till_type,
       lines, whole_lines, sales
FROM sold
WHERE lines >= 5 AND till_type <> pricing_type
