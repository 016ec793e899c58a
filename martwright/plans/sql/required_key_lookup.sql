SELECT order_id, order_item_id, product_key, seller_key
FROM order_items JOIN dim_product USING (product_id) JOIN dim_seller USING (seller_id)
