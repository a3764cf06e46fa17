SELECT station, sum(total_price)::DECIMAL(18, 2) AS sales,
       sum(total_price) / nullif(sum(sum(total_price)) OVER (), 0) AS sales_share
FROM counted_lines JOIN (SELECT DISTINCT order_id, station FROM pos_orders) USING (order_id)
GROUP BY station
