WITH visits AS (
    SELECT list_sort(list(DISTINCT order_date)) AS days
    FROM sale_orders
    WHERE customer_id <> 'Unknown' AND order_date <= DATE '2021-12-31'
    GROUP BY customer_id
),
waits AS (
    SELECT year(days[1]) || '-Q' || quarter(days[1]) AS cohort_quarter,
           (coalesce(days[2], DATE '2021-12-31') - days[1])::INT AS wait_days,
           days[2] IS NOT NULL AS came_back
    FROM visits
),
steps AS (
    SELECT cohort_quarter, wait_days,
           (SELECT count(*) FROM waits other
            WHERE other.cohort_quarter = own.cohort_quarter
              AND other.wait_days >= own.wait_days) AS at_risk,
           count(*) AS returned
    FROM waits own
    WHERE came_back
    GROUP BY 1, 2
)
SELECT *, product(1 - returned / at_risk)
              OVER (PARTITION BY cohort_quarter ORDER BY wait_days) AS still_away
FROM steps
