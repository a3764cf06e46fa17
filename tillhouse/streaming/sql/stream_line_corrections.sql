WITH versions AS (
    SELECT line_id, order_id, total_price, changed_at, correction_id, voided FROM line_corrections
    UNION ALL
    SELECT line_id, order_id, total_price, NULL, NULL, false FROM pos_lines
),
newest AS (
    SELECT DISTINCT ON (line_id) * FROM versions
    ORDER BY changed_at DESC NULLS LAST, correction_id DESC
)
SELECT order_id, count(*) AS lines, count(correction_id) AS corrected_lines,
       sum(total_price)::DECIMAL(18, 2) AS sales
FROM newest
WHERE NOT voided AND order_id IS NOT NULL
GROUP BY order_id
