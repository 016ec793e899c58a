-- Without fact_key, whose values are only promised to be unique and positive.
SELECT order_id, order_item_id, customer_unique_id, customer_zip AS zip_code_prefix, product_id,
       seller_id, payment_type, order_status, purchase_date_key, delivered_date_key,
       estimated_date_key, price, freight_value, price + freight_value AS item_total,
       payment_installments, review_score, delivery_days, delivery_delay_days, 1 AS item_count,
       is_first_item
FROM sold_items JOIN date_key USING (order_id)
