WITH quarters AS (
    SELECT
        year,
        quarter(order_date)::INT AS quarter,
        sum(total_price) FILTER (customer_type = 'Retail')::DECIMAL(18, 2) AS retail_sales,
        sum(total_price) FILTER (customer_type = 'Wholesale')::DECIMAL(18, 2) AS wholesale_sales,
        (retail_sales + wholesale_sales)::DECIMAL(18, 2) AS total_sales
    FROM customer_lines
    GROUP BY 1, 2
)
SELECT year, quarter,
       retail_sales, retail_sales / nullif(total_sales, 0) AS retail_share,
       wholesale_sales, wholesale_sales / nullif(total_sales, 0) AS wholesale_share,
       total_sales
FROM quarters
ORDER BY year NULLS FIRST, quarter
