WITH newest AS (
    SELECT DISTINCT ON (line_id) * FROM line_corrections
    ORDER BY changed_at DESC, correction_id DESC
)
SELECT
    last_day(changed_at) AS month,
    count(*) AS lines,
    count(*) FILTER (voided) AS voids,
    (coalesce(sum(c.total_price) FILTER (NOT voided), 0)
        - coalesce(sum(l.total_price), 0))::DECIMAL(18, 2) AS sales_change
FROM newest c LEFT JOIN pos_lines l USING (line_id)
GROUP BY 1
