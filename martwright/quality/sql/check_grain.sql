SELECT table_name, cells ->> 'order_id' AS order_id, cells ->> key_column AS second_key,
       count(*) AS row_count, count(DISTINCT cells::VARCHAR) AS distinct_rows
FROM source_rows
JOIN (VALUES
    ('order_items', 'order_item_id'),
    ('order_payments', 'payment_sequential'),
    ('order_reviews', 'review_id')
) AS grains (table_name, key_column) USING (table_name)
GROUP BY ALL
HAVING count(*) > 1
