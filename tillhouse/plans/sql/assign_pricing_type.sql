SELECT product_id, product_name, pricing_type FROM revised_products
