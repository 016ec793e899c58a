-- Each order that has a customer, with the cleaned address it was placed from.
SELECT o.*, customer_unique_id, customer_zip_code_prefix AS customer_zip,
       lower(trim(customer_city, ' ')) AS customer_city,
       upper(customer_state) AS customer_state,
       coalesce(region, 'Unknown') AS customer_region
FROM dated_orders o
JOIN order_customers USING (customer_id)
LEFT JOIN state_regions ON state = upper(customer_state)
