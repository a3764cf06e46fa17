SELECT order_id, order_date, order_time FROM sale_orders WHERE order_datetime IS NULL
