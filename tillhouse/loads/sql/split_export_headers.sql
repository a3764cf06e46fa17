SELECT
    order_id,
    first(order_date ORDER BY row_id) AS order_date,
    first(order_time ORDER BY row_id) AS order_time,
    first(customer_id ORDER BY row_id) AS customer_id,
    count(DISTINCT (r.order_date, r.order_time, r.customer_id)) AS header_variants,
    count(DISTINCT file_name) AS files,
    count(*) AS lines,
    sum(total_price)::DECIMAL(18, 2) AS sales
FROM export_records r
WHERE status = 'ok'
GROUP BY order_id
