WITH sold AS (
    SELECT category_id, order_date AS day, total_price
    FROM imported_lines
    WHERE year BETWEEN 2019 AND 2021
),
every_day AS (
    SELECT category_id, DATE '2019-01-01' + unnest(range(1096))::INT, 0 FROM sold GROUP BY 1
),
daily AS (
    SELECT category_id, day, sum(total_price)::DECIMAL(18, 2) AS sales
    FROM (FROM sold UNION ALL FROM every_day)
    GROUP BY ALL
)
SELECT
    *,
    sum(sales) OVER (days ROWS 6 PRECEDING)::DECIMAL(18, 2) AS sales_7d,
    sum(sales) OVER (days ROWS 27 PRECEDING)::DECIMAL(18, 2) AS sales_28d,
    sum(sales) OVER (PARTITION BY category_id, year(day) ORDER BY day)::DECIMAL(18, 2)
        AS year_to_date,
    lag(sales, 364) OVER days AS sales_year_ago
FROM daily
WINDOW days AS (PARTITION BY category_id ORDER BY day)
