SELECT
    year,
    sum(total_price) FILTER (dayofweek(order_date) = 0)::DECIMAL(18, 2) AS sunday,
    sum(total_price) FILTER (dayofweek(order_date) = 1)::DECIMAL(18, 2) AS monday,
    sum(total_price) FILTER (dayofweek(order_date) = 2)::DECIMAL(18, 2) AS tuesday,
    sum(total_price) FILTER (dayofweek(order_date) = 3)::DECIMAL(18, 2) AS wednesday,
    sum(total_price) FILTER (dayofweek(order_date) = 4)::DECIMAL(18, 2) AS thursday,
    sum(total_price) FILTER (dayofweek(order_date) = 5)::DECIMAL(18, 2) AS friday,
    sum(total_price) FILTER (dayofweek(order_date) = 6)::DECIMAL(18, 2) AS saturday
FROM counted_lines
WHERE year IS NOT NULL
GROUP BY year
