SELECT subcategory_id, year, sum(total_price)::DECIMAL(18, 2) AS sales,
       sum(pounds_sold)::DECIMAL(20, 4) AS pounds
FROM product_lines
GROUP BY 1, 2
