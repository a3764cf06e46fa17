WITH nearby AS (
    SELECT *, CASE
        WHEN customer_id = 'Unknown' THEN 'anonymous'
        WHEN max(location_id) OVER own = 1 THEN 'lost'
        WHEN min(location_id) OVER own = 2 THEN 'gained'
        ELSE 'followed' END AS segment
    FROM counted_lines
    WHERE order_date BETWEEN DATE '2021-06-22' AND DATE '2021-12-18'
    WINDOW own AS (PARTITION BY customer_id)
)
SELECT
    segment,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT order_id) FILTER (location_id = 1) AS orders_before,
    count(DISTINCT order_id) FILTER (location_id = 2) AS orders_after,
    sum(if(location_id = 1, total_price, 0))::DECIMAL(18, 2) AS sales_before,
    sum(if(location_id = 2, total_price, 0))::DECIMAL(18, 2) AS sales_after
FROM nearby
GROUP BY segment
