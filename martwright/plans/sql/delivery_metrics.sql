SELECT order_id, delivery_days, delivery_delay_days FROM dated_orders
