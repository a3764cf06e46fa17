SELECT
    CASE WHEN amount >= 200 THEN '200 and over' WHEN amount >= 50 THEN '50 to under 200'
         WHEN amount >= 10 THEN '10 to under 50' WHEN amount > 0 THEN 'under 10'
         ELSE 'nothing or refund' END AS band,
    count(*) AS orders,
    sum(amount)::DECIMAL(18, 2) AS sales
FROM (SELECT sum(total_price) AS amount FROM counted_lines GROUP BY order_id)
GROUP BY band
