SELECT product_id, imported_subcategory_id, subcategory_id, subcategory FROM revised_products
