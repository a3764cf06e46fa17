SELECT category, subcategory, count(*) AS products
FROM listed_products
WHERE subcategory IS NOT NULL
GROUP BY ALL
