SELECT order_id, customer_key
FROM placed_orders JOIN dim_customer USING (customer_unique_id)
WHERE (customer_zip, customer_city, customer_state) = (zip_code_prefix, city, state)
