SELECT gap, unmatched_value, count(*) AS row_count
FROM (
    SELECT 'order_without_items' AS gap, order_id AS unmatched_value
    FROM market_orders ANTI JOIN order_items USING (order_id)
    UNION ALL SELECT 'order_without_payment', order_id
    FROM market_orders ANTI JOIN order_payments USING (order_id)
    UNION ALL SELECT 'order_without_review', order_id
    FROM market_orders ANTI JOIN order_reviews USING (order_id)
    UNION ALL SELECT 'payment_without_order', order_id
    FROM order_payments ANTI JOIN market_orders USING (order_id)
    UNION ALL SELECT 'review_without_order', order_id
    FROM order_reviews ANTI JOIN market_orders USING (order_id)
    UNION ALL SELECT 'customer_without_order', customer_id
    FROM order_customers ANTI JOIN market_orders USING (customer_id)
    UNION ALL SELECT 'customer_zip_without_point', customer_zip_code_prefix
    FROM order_customers
    ANTI JOIN geolocation ON geolocation_zip_code_prefix = customer_zip_code_prefix
    UNION ALL SELECT 'seller_zip_without_point', seller_zip_code_prefix
    FROM sellers ANTI JOIN geolocation ON geolocation_zip_code_prefix = seller_zip_code_prefix
    UNION ALL SELECT 'category_without_translation', p.product_category_name
    FROM products p
    ANTI JOIN category_translation t
        ON lower(rtrim(t.product_category_name, ' ')) = lower(rtrim(p.product_category_name, ' '))
    WHERE trim(p.product_category_name, ' ') != ''
)
WHERE unmatched_value IS NOT NULL
GROUP BY ALL
