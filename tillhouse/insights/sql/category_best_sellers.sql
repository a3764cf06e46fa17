WITH ranked AS (
    SELECT
        category_id,
        month,
        row_number() OVER (PARTITION BY category_id, month
                           ORDER BY sum(total_price) DESC, product_id)::INT AS sales_rank,
        product_id,
        sum(total_price)::DECIMAL(18, 2) AS sales
    FROM imported_lines
    WHERE category_id IS NOT NULL AND month IS NOT NULL
    GROUP BY category_id, month, product_id
)
SELECT this.*, earlier.sales_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.product_id = this.product_id AND last_day(earlier.month + 1) = this.month
WHERE this.sales_rank <= 3
