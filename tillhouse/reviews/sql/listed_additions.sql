SELECT product_id, product_name, cost, price_each, true AS active, NULL::BIGINT AS subcategory_id
FROM listed_products ANTI JOIN pos_products USING (product_id)
