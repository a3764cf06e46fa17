SELECT product_id, product_name, price_each, subcategory_id, subcategory, category_id, category
FROM imported_products
WHERE categorised AND product_name IS NOT NULL
ORDER BY subcategory_id, product_id
