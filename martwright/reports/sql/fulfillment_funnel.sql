SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS orders,
       count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS handed_over,
       count(order_delivered_customer_date) AS delivered,
       avg(days_to_approve) AS avg_days_to_approve, avg(days_to_carrier) AS avg_days_to_carrier,
       avg(days_carrier_to_customer) AS avg_days_carrier_to_customer,
       avg(days_total) AS avg_days_total
FROM order_states
WHERE extracted_at IS NULL
GROUP BY ALL
