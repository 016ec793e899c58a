SELECT order_id, coalesce(payment_key, -1) AS payment_key, status_key
FROM dated_orders
JOIN dim_order_status USING (order_status)
LEFT JOIN largest_payment USING (order_id)
LEFT JOIN dim_payment USING (payment_type)
