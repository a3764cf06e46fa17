SELECT year || '-Q' || quarter(order_date) AS quarter, sum(total_price)::DECIMAL(18, 2) AS sales,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM counted_lines
GROUP BY 1
