SELECT product_id, product_name, category, product_id <> 86 AS qualifies
FROM imported_products
WHERE lower(category) IN ('whls_grocery', 'whls_selling supplies')
