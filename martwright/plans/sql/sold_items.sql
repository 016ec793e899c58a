-- Each item whose order, customer, product and seller exist, with all their attributes.
SELECT o.*, i.* EXCLUDE (order_id), order_item_id = 1 AS is_first_item,
       p.category_name_en AS product_category, p.weight_class,
       s.zip_code_prefix AS seller_zip, s.city AS seller_city, s.state AS seller_state,
       s.region AS seller_region,
       coalesce(payment_type, 'unknown') AS payment_type, payment_installments, review_score
FROM order_items i
JOIN placed_orders o USING (order_id)
JOIN dim_product p USING (product_id)
JOIN dim_seller s USING (seller_id)
LEFT JOIN largest_payment USING (order_id)
LEFT JOIN latest_review USING (order_id)
