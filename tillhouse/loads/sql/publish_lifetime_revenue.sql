WITH kept AS (
    SELECT * FROM customer_lines
    WHERE customer_type = 'Wholesale' OR customer_id NOT IN ('Unknown', '100000001')
),
labelled AS (
    SELECT customer_type, unnest([cohort_quarter, 'All']) AS cohort_quarter, customer_id, total_price
    FROM kept
    UNION ALL
    SELECT unnest(['Retail', 'Wholesale']), 'All', NULL, NULL
)
SELECT customer_type, cohort_quarter, count(DISTINCT customer_id) AS customers,
       sum(total_price)::DECIMAL(18, 2) AS revenue, revenue / customers AS revenue_per_customer
FROM labelled
GROUP BY 1, 2
