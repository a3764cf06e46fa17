SELECT lower(payment_type) AS tender, count(DISTINCT order_id) AS orders,
       sum(total_price)::DECIMAL(18, 2) AS sales
FROM counted_lines JOIN (SELECT DISTINCT order_id, payment_type FROM pos_orders) USING (order_id)
GROUP BY 1
