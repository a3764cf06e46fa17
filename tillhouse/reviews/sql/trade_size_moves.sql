SELECT product_id, product_name, subcategory_id,
       imported_subcategory_id IS DISTINCT FROM subcategory_id AS moved
FROM moved_products
WHERE contains(lower(product_name), 'whls')
