SELECT category, subcategory, product_name, price_each
FROM imported_products
WHERE active
ORDER BY category NULLS FIRST, subcategory NULLS FIRST, price_each DESC NULLS LAST, product_id
