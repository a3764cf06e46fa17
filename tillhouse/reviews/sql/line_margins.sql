SELECT line_id, (total_price - cost)::DECIMAL(18, 2) AS margin,
       margin / nullif(total_price, 0) AS margin_rate
FROM counted_lines
