SELECT
    product_id,
    if(old.product_id IS NULL, new.product_name, old.product_name) AS product_name,
    coalesce(new.cost, old.cost) AS cost,
    coalesce(new.price_each, old.price_each) AS price_each,
    CASE WHEN old.product_id IS NULL THEN 'inserted'
         WHEN coalesce(new.cost, old.cost) IS DISTINCT FROM old.cost THEN 'updated'
         WHEN coalesce(new.price_each, old.price_each) IS DISTINCT FROM old.price_each THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM pos_products old FULL JOIN listed_products new USING (product_id)
