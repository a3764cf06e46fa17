WITH members AS (
    SELECT * FROM sale_customers
    WHERE cohort_month <= DATE '2021-12-31' AND customer_id <> '100000001'
),
ages AS (
    SELECT cohort_month,
           unnest(range(date_diff('month', cohort_month, DATE '2021-12-31') + 1))::INT AS months_since,
           count(*) AS cohort_size
    FROM members
    GROUP BY cohort_month
),
earned AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
           sum(total_price) AS amount
    FROM counted_lines JOIN members USING (customer_id)
    GROUP BY ALL
)
SELECT
    ages.*,
    coalesce(amount, 0)::DECIMAL(18, 2) AS revenue,
    sum(coalesce(amount, 0)) OVER so_far::DECIMAL(18, 2) AS cumulative_revenue,
    sum(coalesce(amount, 0)) OVER so_far / cohort_size AS revenue_per_customer
FROM ages LEFT JOIN earned USING (cohort_month, months_since)
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_since)
