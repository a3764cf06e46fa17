SELECT product_id, local_product FROM revised_products
