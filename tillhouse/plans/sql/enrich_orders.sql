SELECT order_id, customer_id, order_date, order_time, order_datetime, location_id, sqft
FROM sale_orders LEFT JOIN sites USING (location_id)
