-- Each order with its cleaned status, its dates and its delivery measures.
SELECT * REPLACE (lower(trim(order_status, ' ')) AS order_status),
       order_purchase_timestamp::DATE AS purchase_date,
       order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_date,
       year(purchase_date)::INT AS year,
       strftime(purchase_date, '%Y-%m') AS year_month,
       (delivered_date - purchase_date)::INT AS delivery_days,
       (delivered_date - estimated_date)::INT AS delivery_delay_days,
       if(delivered_date > estimated_date, 1, 0) AS is_late
FROM market_orders
