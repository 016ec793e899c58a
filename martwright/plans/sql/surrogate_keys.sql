SELECT customer_unique_id, row_number() OVER (ORDER BY md5(customer_unique_id)) AS person_key
FROM order_customers
GROUP BY customer_unique_id
