SELECT time_bucket(INTERVAL 15 MINUTES, order_datetime) AS start, count(*) AS orders
FROM sale_orders
WHERE order_datetime IS NOT NULL
GROUP BY 1
ORDER BY orders DESC, start
LIMIT 20
