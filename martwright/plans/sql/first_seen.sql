SELECT customer_unique_id, customer_zip AS zip_code_prefix, customer_city AS city,
       customer_state AS state, count(*) AS orders, min(purchase_date) AS start_date
FROM placed_orders
GROUP BY ALL
