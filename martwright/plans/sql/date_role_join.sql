SELECT order_id,
       coalesce(dayname(purchase_date), 'Unknown') AS purchase_day,
       coalesce(dayname(delivered_date), 'Unknown') AS delivered_day,
       coalesce(dayname(estimated_date), 'Unknown') AS estimated_day
FROM dated_orders
