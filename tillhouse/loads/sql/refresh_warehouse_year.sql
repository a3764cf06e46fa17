WITH earlier_wholesale AS (
    SELECT customer_id
    FROM trade_lines
    WHERE coalesce(year < 2021, true)
    GROUP BY customer_id, product_id
    HAVING sum(total_price) > 75
)
SELECT
    customer_id,
    CASE WHEN customer_id IN (FROM earlier_wholesale) THEN 'Wholesale'
         WHEN customer_id = 'Unknown' OR bool_or(coalesce(year < 2021, true)) THEN 'Retail'
    END AS previous_type,
    customer_type,
    cohort_month,
    count(order_id) AS orders
FROM sale_customers LEFT JOIN sale_orders USING (customer_id)
GROUP BY customer_id, customer_type, cohort_month
