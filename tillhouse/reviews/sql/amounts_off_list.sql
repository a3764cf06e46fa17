SELECT product_id, count(*) AS lines, sum(gap)::DECIMAL(18, 2) AS given_away
FROM (SELECT product_id, round(quantity * product_price, 2) - total_price AS gap FROM counted_lines)
WHERE abs(gap) > 0.01
GROUP BY product_id
