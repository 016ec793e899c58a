SELECT seller_state, customer_state, count(*) AS items, avg(freight_value) AS avg_freight,
       avg(is_late) AS late_rate,
       list(delivery_days ORDER BY delivery_days NULLS LAST)[(count(delivery_days) + 1) // 2]
           AS median_days,
       list(delivery_days ORDER BY delivery_days NULLS LAST)[(9 * count(delivery_days) + 9) // 10]
           AS p90_days
FROM delivery_mart
GROUP BY seller_state, customer_state
