WITH active AS (
    SELECT customer_id, month, sum(total_price) AS spent,
           month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM counted_lines
    WHERE customer_id <> 'Unknown' AND order_date <= DATE '2021-12-31'
    GROUP BY customer_id, month
),
a_month_later AS (
    SELECT customer_id, last_day(month + 1) AS month, spent AS spent_before FROM active
)
SELECT
    month,
    CASE WHEN spent IS NULL THEN 'lapsed' WHEN is_first THEN 'new'
         WHEN spent_before IS NULL THEN 'returned' ELSE 'retained' END AS status,
    count(*) AS customers,
    coalesce(sum(spent), 0)::DECIMAL(18, 2) AS sales,
    coalesce(sum(spent_before), 0)::DECIMAL(18, 2) AS previous_sales
FROM active FULL JOIN a_month_later USING (customer_id, month)
WHERE month <= DATE '2021-12-31'
GROUP BY 1, 2
ORDER BY 1, 2
