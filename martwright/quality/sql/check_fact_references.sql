WITH used AS (
    SELECT unnest([
               (f.customer_unique_id, zip_code_prefix, customer_city, customer_state)::VARCHAR,
               product_id, seller_id, nullif(payment_type, 'unknown'),
               nullif(f.order_status, 'unknown'), purchase_date::VARCHAR, delivered_date::VARCHAR,
               estimated_date::VARCHAR
           ]) AS member,
           unnest(range(1, 9)) AS key_no
    FROM fact_order_item f JOIN placed_orders USING (order_id)
)
SELECT ['customer_key', 'product_key', 'seller_key', 'payment_key', 'status_key',
        'purchase_date_key', 'delivered_date_key', 'estimated_date_key'][key_no] AS key_column,
       count(DISTINCT member) + (count(used.key_no) > count(member))::INT AS distinct_keys,
       count(used.key_no) - count(member) AS unknown_rows,
       count(*) FILTER (key_no > 5 AND member NOT BETWEEN '2016-01-01' AND '2019-12-31')
           AS orphan_rows
FROM range(1, 9) AS every_key (key_no) LEFT JOIN used USING (key_no)
GROUP BY key_no
