SELECT column_name, raw,
       if(column_name = 'customer_state', upper(raw), lower(trim(raw, ' '))) AS cleaned,
       count(*) AS row_count
FROM (
    SELECT 'customer_city' AS column_name, customer_city AS raw FROM order_customers
    UNION ALL SELECT 'customer_state', customer_state FROM order_customers
    UNION ALL SELECT 'payment_type', payment_type FROM order_payments
    UNION ALL SELECT 'order_status', order_status FROM market_orders
)
GROUP BY ALL
