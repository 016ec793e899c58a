SELECT order_id, order_item_id, payment_type, payment_installments, review_score FROM sold_items
