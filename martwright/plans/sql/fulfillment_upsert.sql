SELECT order_id, n.found_status AS order_status,
       coalesce(s.purchase_date_key, n.purchase_date_key) AS purchase_date_key,
       n.approved_date_key, n.carrier_date_key, n.delivered_date_key,
       coalesce(s.estimated_date_key, n.estimated_date_key) AS estimated_date_key,
       n.days_to_approve, n.days_to_carrier, n.days_carrier_to_customer, n.days_total,
       CASE WHEN n.extracted_at IS NULL THEN 'kept'
            WHEN s.order_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM order_states n LEFT JOIN fact_order_fulfillment s USING (order_id)
WHERE n.is_newest
