SELECT imported_subcategory_id, subcategory_id, count(*) AS products, subcategory, category_id
FROM revised_products
WHERE imported_subcategory_id IS DISTINCT FROM subcategory_id
GROUP BY ALL
