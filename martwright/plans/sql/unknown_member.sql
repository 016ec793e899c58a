SELECT unnest(['payment_key', 'status_key', 'purchase_date_key', 'delivered_date_key',
               'estimated_date_key']) AS key_column,
       unnest([count(*) FILTER (payment_key = -1), count(*) FILTER (status_key = -1),
               count(*) - count(purchase_date), count(*) - count(delivered_date),
               count(*) - count(estimated_date)]) AS orders
FROM optional_key_lookup JOIN dated_orders USING (order_id)
