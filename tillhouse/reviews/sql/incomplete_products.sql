SELECT product_id, product_name, price_each, categorised
FROM imported_products
WHERE active AND (product_name IS NOT NULL AND price_each > 0 AND categorised) IS NOT TRUE
