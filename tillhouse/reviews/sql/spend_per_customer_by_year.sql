SELECT year, count(DISTINCT customer_id) AS customers,
       sum(total_price) / customers AS sales_per_customer
FROM counted_lines
WHERE customer_id <> 'Unknown'
GROUP BY year
