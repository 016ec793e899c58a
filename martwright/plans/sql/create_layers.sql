SELECT 'staging' AS layer, table_name, row_count FROM table_row_counts
UNION ALL
SELECT 'source', table_name, 0 FROM table_row_counts
WHERE table_name NOT IN ('order_payments', 'order_reviews', 'geolocation')
UNION ALL
SELECT 'warehouse', unnest(['dim_payment', 'dim_order_status']), 1
UNION ALL
SELECT 'warehouse', unnest(['dim_date', 'dim_product', 'dim_seller', 'dim_customer',
                            'fact_order_item', 'fact_order_fulfillment']), 0
