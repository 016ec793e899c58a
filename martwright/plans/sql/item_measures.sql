SELECT order_id, order_item_id, price + freight_value AS item_total, 1 AS item_count,
       order_item_id = 1 AS is_first_item
FROM order_items
