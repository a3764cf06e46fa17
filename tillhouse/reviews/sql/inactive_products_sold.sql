SELECT product_id, product_name
FROM pos_products
WHERE NOT active
  AND product_id IN (SELECT product_id FROM counted_lines
                     WHERE order_date BETWEEN DATE '2021-10-03' AND DATE '2021-12-31')
