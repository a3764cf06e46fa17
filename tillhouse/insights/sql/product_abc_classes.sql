WITH totals AS (
    SELECT product_id, coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS sales,
           max(order_date) AS last_sold
    FROM pos_products LEFT JOIN counted_lines USING (product_id)
    GROUP BY product_id
),
ranked AS (
    SELECT *, sum(sales) OVER (ORDER BY sales DESC) - sum(sales) OVER (PARTITION BY sales) AS higher,
           sum(greatest(sales, 0)) OVER () AS total
    FROM totals
)
SELECT product_id, sales, last_sold,
       CASE WHEN sales <= 0 THEN 'D' WHEN 100 * higher < 80 * total THEN 'A'
            WHEN 100 * higher < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
