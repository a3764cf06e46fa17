SELECT line_id, coalesce(l.cost, round(quantity * p.cost, 2))::DECIMAL(18, 2) AS cost,
       l.cost IS NOT NULL AS recorded
FROM counted_lines l LEFT JOIN pos_products p USING (product_id)
