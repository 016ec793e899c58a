SELECT 'order_customers' AS table_name, count(*) AS row_count FROM order_customers
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'category_translation', count(*) FROM category_translation
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'market_orders', count(*) FROM market_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'geolocation', count(*) FROM geolocation
