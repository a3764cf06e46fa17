SELECT year, sum(if(customer_id = 'Unknown', total_price, 0))::DECIMAL(18, 2) AS anonymous_sales,
       anonymous_sales / nullif(sum(total_price), 0) AS share
FROM counted_lines
GROUP BY year
