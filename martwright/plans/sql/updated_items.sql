-- The sold items once all five later extracts are staged.
WITH items AS (
    SELECT * FROM order_items ANTI JOIN item_updates USING (order_id, order_item_id)
    UNION ALL
    SELECT * FROM item_updates
), payment AS (
    SELECT order_id, lower(trim(payment_type, ' ')) AS cleaned_type, payment_installments
    FROM (SELECT * FROM order_payments UNION ALL SELECT * FROM payment_updates)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY payment_value DESC NULLS LAST, payment_sequential NULLS FIRST,
                 cleaned_type NULLS FIRST, payment_installments NULLS FIRST
    ) = 1
), review AS (
    SELECT order_id, review_score
    FROM (SELECT * FROM order_reviews UNION ALL SELECT * FROM review_updates)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                 review_id NULLS FIRST, review_score NULLS FIRST
    ) = 1
)
SELECT order_id, order_item_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
       product_id, seller_id, coalesce(cleaned_type, 'unknown') AS payment_type,
       lower(trim(order_status, ' ')) AS order_status, purchase_date_key, delivered_date_key,
       estimated_date_key, price, freight_value, price + freight_value AS item_total,
       payment_installments, review_score, days_total AS delivery_days,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days,
       1 AS item_count, order_item_id = 1 AS is_first_item
FROM items
JOIN order_states USING (order_id)
JOIN order_customers USING (customer_id)
JOIN dim_product_upsert USING (product_id)
JOIN sellers USING (seller_id)
LEFT JOIN payment USING (order_id)
LEFT JOIN review USING (order_id)
WHERE is_newest
