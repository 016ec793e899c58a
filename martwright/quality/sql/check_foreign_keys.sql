SELECT 'market_orders' AS table_name, 'customer_id' AS key_column,
       count(DISTINCT customer_id) AS distinct_keys, count(*) - count(p.customer_id) AS orphan_rows
FROM market_orders LEFT JOIN order_customers p USING (customer_id)
UNION ALL
SELECT 'order_items', 'order_id', count(DISTINCT order_id), count(*) - count(p.order_id)
FROM order_items LEFT JOIN market_orders p USING (order_id)
UNION ALL
SELECT 'order_items', 'product_id', count(DISTINCT product_id), count(*) - count(p.product_id)
FROM order_items LEFT JOIN products p USING (product_id)
UNION ALL
SELECT 'order_items', 'seller_id', count(DISTINCT seller_id), count(*) - count(p.seller_id)
FROM order_items LEFT JOIN sellers p USING (seller_id)
