-- A freshly loaded warehouse breaks no rule, except where a customer version has no start date.
WITH listed (table_name, keys, required) AS (
    VALUES ('dim_customer', ['customer_key'], ['customer_unique_id', 'start_date', 'is_current']),
           ('dim_product', ['product_key', 'product_id'], []),
           ('dim_seller', ['seller_key', 'seller_id'], []),
           ('dim_payment', ['payment_key', 'payment_type'], []),
           ('dim_order_status', ['status_key', 'order_status'], []),
           ('fact_order_item', ['fact_key'],
            ['customer_key', 'product_key', 'seller_key', 'payment_key', 'status_key',
             'purchase_date_key', 'delivered_date_key', 'estimated_date_key', 'order_id',
             'order_item_id', 'price', 'freight_value', 'item_count', 'is_first_item'])
), rules AS (
    SELECT table_name, 'unique' AS rule, unnest(keys) AS column_name FROM listed
    UNION ALL SELECT table_name, 'not_null', unnest(keys || required) FROM listed
    UNION ALL SELECT 'fact_order_item', 'unique', 'order_id,order_item_id'
)
SELECT table_name, rule, column_name, row_count,
       if(column_name = 'start_date', (SELECT count(*) FROM undated_versions), 0) AS violations
FROM rules JOIN full_load USING (table_name)
