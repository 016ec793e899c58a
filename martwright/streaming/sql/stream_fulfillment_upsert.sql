SELECT u.* EXCLUDE (action)
       REPLACE (o.purchase_date_key AS purchase_date_key,
                o.estimated_date_key AS estimated_date_key)
FROM fulfillment_upsert u JOIN order_states o USING (order_id)
WHERE o.is_oldest
