SELECT sum(total_price)::DECIMAL(18, 2) AS sales, sum(pounds_sold)::DECIMAL(20, 4) AS pounds,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM product_lines
