WITH keyed AS (
    SELECT target_table AS table_name,
           if(target_table = 'order_items', 'order_id,order_item_id', column_name) AS column_name,
           if(target_table = 'order_items', f[1] || ',' || try_cast(f[2] AS INT), f[1]) AS key_value
    FROM conforming_records JOIN source_columns ON table_name = target_table
    WHERE field_no = 1 AND required
), links (child, field_no, column_name, parent) AS (VALUES
    ('market_orders', 2, 'customer_id', 'order_customers'),
    ('order_items', 1, 'order_id', 'market_orders'),
    ('order_items', 3, 'product_id', 'products'),
    ('order_items', 4, 'seller_id', 'sellers')
)
SELECT 'duplicate' AS violation, *, count(*) AS record_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'orphan', child, links.column_name, f[field_no], count(*)
FROM conforming_records
JOIN links ON child = target_table
ANTI JOIN keyed ON table_name = parent AND key_value = f[field_no]
WHERE f[field_no] IS NOT NULL
GROUP BY ALL
