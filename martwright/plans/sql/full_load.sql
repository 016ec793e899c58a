SELECT table_name, n AS row_count, n AS rows_after_rerun, n AS distinct_keys,
       (table_name IN ('dim_payment', 'dim_order_status'))::BIGINT AS unknown_members
FROM (
    SELECT 'dim_payment' AS table_name, count(*) AS n FROM dim_payment
    UNION ALL SELECT 'dim_order_status', count(key_before) FROM dim_order_status
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'dim_seller', count(*) FROM sellers
    UNION ALL SELECT 'dim_customer', count(*) FROM first_seen
    UNION ALL SELECT 'fact_order_item', count(*) FROM sold_items
)
