SELECT DISTINCT * FROM pos_orders WHERE order_id IS NOT NULL
