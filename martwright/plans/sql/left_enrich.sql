SELECT customer_id, customer_zip_code_prefix AS zip_code_prefix,
       coalesce(region, 'Unknown') AS region, latitude, longitude
FROM order_customers
LEFT JOIN state_regions ON state = upper(customer_state)
LEFT JOIN geo_centroid ON zip_code_prefix = customer_zip_code_prefix
