SELECT * FROM all_products
