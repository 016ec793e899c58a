SELECT customer_state, count(*) AS customer_records, coalesce(min(region), 'Unknown') AS region
FROM order_customers LEFT JOIN state_regions ON state = upper(customer_state)
GROUP BY customer_state
