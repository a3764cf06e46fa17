WITH yearly AS (
    SELECT product_id, category_id, year, sum(total_price) AS amount, sum(quantity) AS units
    FROM imported_lines
    WHERE product_id IS NOT NULL AND quantity > 0 AND year IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(a.category_id, b.category_id) AS category_id, coalesce(b.year, a.year + 1) AS year,
           a.amount AS earlier, b.amount AS later, a.amount * (b.units / a.units) AS at_old_prices
    FROM yearly a FULL JOIN yearly b ON a.product_id = b.product_id AND a.year + 1 = b.year
)
SELECT
    category_id,
    year,
    coalesce(sum(earlier), 0)::DECIMAL(18, 2) AS previous_sales,
    coalesce(sum(later), 0)::DECIMAL(18, 2) AS sales,
    sum(if(earlier IS NULL, later, 0))::DECIMAL(18, 2) AS new_sales,
    sum(if(later IS NULL, earlier, 0))::DECIMAL(18, 2) AS dropped_sales,
    sum(at_old_prices) / nullif(sum(earlier) FILTER (later IS NOT NULL), 0) AS volume_index,
    sum(later) FILTER (earlier IS NOT NULL) / nullif(sum(at_old_prices), 0) AS price_index
FROM compared
WHERE year IN (2020, 2021)
GROUP BY 1, 2
