-- Every row of the nine source tables as a JSON object.
SELECT 'order_customers' AS table_name, to_json(t) AS cells FROM order_customers t
UNION ALL SELECT 'sellers', to_json(t) FROM sellers t
UNION ALL SELECT 'category_translation', to_json(t) FROM category_translation t
UNION ALL SELECT 'products', to_json(t) FROM products t
UNION ALL SELECT 'market_orders', to_json(t) FROM market_orders t
UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
UNION ALL SELECT 'order_payments', to_json(t) FROM order_payments t
UNION ALL SELECT 'order_reviews', to_json(t) FROM order_reviews t
UNION ALL SELECT 'geolocation', to_json(t) FROM geolocation t
