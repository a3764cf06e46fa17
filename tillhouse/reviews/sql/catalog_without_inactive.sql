SELECT * EXCLUDE (product_description) FROM pos_products WHERE active IS NOT FALSE
