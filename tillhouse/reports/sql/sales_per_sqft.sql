SELECT
    location_id,
    year,
    sum(total_price)::DECIMAL(18, 2) AS sales,
    (max(order_date) - min(order_date) + 1)::INT AS days,
    sales / days * 365 AS annualized_sales,
    sqft,
    annualized_sales / sqft AS sales_per_sqft
FROM counted_lines LEFT JOIN sites USING (location_id)
GROUP BY location_id, year, sqft
ORDER BY year NULLS FIRST, location_id
