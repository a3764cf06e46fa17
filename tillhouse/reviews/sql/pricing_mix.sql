SELECT s.category_id,
       count(*) FILTER (pricing_type = 'Each') AS by_piece,
       count(*) FILTER (pricing_type = 'PerPound') AS by_weight
FROM revised_products p LEFT JOIN pos_subcategories s ON s.subcategory_id = imported_subcategory_id
GROUP BY 1
