SELECT order_id, order_item_id, customer_unique_id, order_status, purchase_date, price
FROM order_items JOIN placed_orders USING (order_id)
