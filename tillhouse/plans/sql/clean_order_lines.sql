SELECT line_id, order_id, coalesce(product_id, 2000) AS product_id, quantity, cost,
       product_price AS line_price_each, total_price AS sale_amount
FROM counted_lines
