SELECT order_id, order_item_id, delivery_delay_days, is_late
FROM sold_items
WHERE delivered_date IS NOT NULL
