-- Every known state of every order with its snapshot columns; the extract has no extracted_at.
SELECT *,
       if(trim(order_status, ' ') = rtrim(order_status, ' '), lower(trim(order_status, ' ')), NULL)
           AS found_status,
       coalesce(strftime(order_purchase_timestamp, '%Y%m%d')::INT, -1) AS purchase_date_key,
       coalesce(strftime(order_approved_at, '%Y%m%d')::INT, -1) AS approved_date_key,
       coalesce(strftime(order_delivered_carrier_date, '%Y%m%d')::INT, -1) AS carrier_date_key,
       coalesce(strftime(order_delivered_customer_date, '%Y%m%d')::INT, -1) AS delivered_date_key,
       coalesce(strftime(order_estimated_delivery_date, '%Y%m%d')::INT, -1) AS estimated_date_key,
       (order_approved_at::DATE - order_purchase_timestamp::DATE)::INT AS days_to_approve,
       (order_delivered_carrier_date::DATE - order_purchase_timestamp::DATE)::INT
           AS days_to_carrier,
       (order_delivered_customer_date::DATE - order_delivered_carrier_date::DATE)::INT
           AS days_carrier_to_customer,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS days_total,
       row_number() OVER (PARTITION BY order_id ORDER BY extracted_at NULLS FIRST) = 1 AS is_oldest,
       row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC NULLS LAST) = 1
           AS is_newest
FROM (SELECT * FROM market_orders UNION ALL BY NAME SELECT * FROM order_updates)
