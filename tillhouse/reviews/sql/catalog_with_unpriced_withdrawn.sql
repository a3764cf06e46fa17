SELECT * EXCLUDE (product_description) REPLACE (
    if(price_each <= 0, NULL, price_each) AS price_each,
    if(price_each <= 0, false, active) AS active
)
FROM pos_products
