SELECT product_id, product_name, price_each, subcategory_id, subcategory, category_id, category
FROM imported_products
WHERE categorised AND contains(lower(product_name), 'whls')
ORDER BY subcategory_id, product_id
