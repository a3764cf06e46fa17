SELECT line_id, product_id, pricing_type, total_price AS sale_amount, pounds_sold
FROM product_lines
