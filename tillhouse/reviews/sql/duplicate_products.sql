SELECT product_name, subcategory_id, price_each, cost, active,
       count(*) AS products, min(product_id) AS first_product_id
FROM pos_products
WHERE product_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
