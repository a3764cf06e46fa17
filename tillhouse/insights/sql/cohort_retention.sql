WITH activity AS (
    SELECT cohort_quarter, customer_id,
           (4 * (year - year(cohort_month)) + quarter(month) - quarter(cohort_month))::INT
               AS quarters_since
    FROM sale_orders JOIN sale_customers USING (customer_id)
    WHERE customer_id <> 'Unknown' AND order_date IS NOT NULL
)
SELECT cohort_quarter, quarters_since, count(DISTINCT customer_id) AS active_customers,
       cohort_size, active_customers / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_quarter, count(*) AS cohort_size FROM sale_customers GROUP BY 1)
    USING (cohort_quarter)
GROUP BY cohort_quarter, quarters_since, cohort_size
ORDER BY cohort_quarter, quarters_since
