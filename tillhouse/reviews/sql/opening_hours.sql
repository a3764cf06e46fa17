SELECT order_date, min(order_time) AS opened, max(order_time) AS closed,
       date_diff('second', min(order_datetime), max(order_datetime)) / 3600 AS hours
FROM sale_orders
WHERE order_datetime IS NOT NULL
GROUP BY order_date
