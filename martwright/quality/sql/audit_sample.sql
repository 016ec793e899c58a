SELECT order_id, customer_region, order_status, count(*) OVER stratum AS stratum_orders,
       stratum_orders / ((stratum_orders + 99) // 100) AS weight
FROM placed_orders
WINDOW stratum AS (PARTITION BY customer_region, order_status)
QUALIFY row_number() OVER (stratum ORDER BY md5(order_id), order_id) <= (stratum_orders + 99) // 100
