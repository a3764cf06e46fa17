WITH peaks AS (
    SELECT customer_id, max(spent) AS peak
    FROM (SELECT customer_id, product_id, sum(total_price) AS spent FROM trade_lines GROUP BY ALL)
    GROUP BY customer_id
),
buyers AS (
    SELECT peak, sum(total_price) AS sales
    FROM counted_lines JOIN peaks USING (customer_id)
    GROUP BY customer_id, peak
)
SELECT step::INT AS threshold, count(peak) AS wholesale_customers,
       coalesce(sum(sales), 0)::DECIMAL(18, 2) AS wholesale_sales,
       wholesale_sales / (SELECT nullif(sum(total_price), 0) FROM counted_lines) AS sales_share
FROM range(0, 501, 25) steps (step) LEFT JOIN buyers ON peak > step
GROUP BY step
