-- Each source column with its position, its type or text width, and `!` if it is required.
WITH layouts (table_name, listed) AS (VALUES
    ('order_customers', ['customer_id 32 !', 'customer_unique_id 32 !',
        'customer_zip_code_prefix 5 !', 'customer_city 100 !', 'customer_state 2 !']),
    ('sellers', ['seller_id 32 !', 'seller_zip_code_prefix 5 !', 'seller_city 100 !',
        'seller_state 2 !']),
    ('category_translation', ['product_category_name 100 !',
        'product_category_name_english 100 !']),
    ('products', ['product_id 32 !', 'product_category_name 100', 'product_name_lenght int',
        'product_description_lenght int', 'product_photos_qty int', 'product_weight_g int',
        'product_length_cm int', 'product_height_cm int', 'product_width_cm int']),
    ('market_orders', ['order_id 32 !', 'customer_id 32 !', 'order_status 20 !',
        'order_purchase_timestamp time', 'order_approved_at time',
        'order_delivered_carrier_date time', 'order_delivered_customer_date time',
        'order_estimated_delivery_date time']),
    ('order_items', ['order_id 32 !', 'order_item_id int !', 'product_id 32 !', 'seller_id 32 !',
        'shipping_limit_date time', 'price money !', 'freight_value money !']),
    ('order_payments', ['order_id 32', 'payment_sequential int', 'payment_type 30',
        'payment_installments int', 'payment_value money']),
    ('order_reviews', ['review_id 32', 'order_id 32', 'review_score int',
        'review_comment_title 200', 'review_comment_message text', 'review_creation_date time',
        'review_answer_timestamp time']),
    ('geolocation', ['geolocation_zip_code_prefix 5', 'geolocation_lat double',
        'geolocation_lng double', 'geolocation_city 100', 'geolocation_state 2'])
)
SELECT table_name, field_count, field_no, split_part(entry, ' ', 1) AS column_name,
       split_part(entry, ' ', 2) AS kind, try_cast(kind AS INT) AS width,
       entry LIKE '%!' AS required
FROM (
    SELECT table_name, len(listed) AS field_count, generate_subscripts(listed, 1) AS field_no,
           unnest(listed) AS entry
    FROM layouts
)
