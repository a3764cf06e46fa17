SELECT month,
       sum(if(isodow(order_date) > 5, total_price, 0)) / nullif(sum(total_price), 0) AS weekend_share
FROM counted_lines
WHERE month IS NOT NULL
GROUP BY month
