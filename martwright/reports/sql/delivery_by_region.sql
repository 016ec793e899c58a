SELECT customer_region, avg(delivery_days) AS avg_days, avg(is_late) AS late_rate
FROM delivery_mart
GROUP BY ALL
