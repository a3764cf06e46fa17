SELECT month, count(*) AS orders, sum(amount)::DECIMAL(18, 2) AS sales
FROM (
    SELECT last_day(first(order_date ORDER BY row_id)) AS month, sum(total_price) AS amount
    FROM export_records
    WHERE status = 'ok'
    GROUP BY order_id
)
WHERE amount IS NOT NULL
GROUP BY month
