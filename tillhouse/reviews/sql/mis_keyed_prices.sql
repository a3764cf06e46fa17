SELECT line_id, product_id, product_price AS line_price_each, price_each
FROM counted_lines JOIN pos_products USING (product_id)
WHERE price_each > 0 AND (product_price > 3 * price_each OR 3 * product_price < price_each)
