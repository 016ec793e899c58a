WITH gaps AS (
    SELECT order_id,
           unnest(['approved_before_purchase', 'carrier_before_approval',
                   'delivered_before_carrier', 'delivered_before_purchase']) AS fault,
           epoch(unnest([order_purchase_timestamp - order_approved_at,
                         order_approved_at - order_delivered_carrier_date,
                         order_delivered_carrier_date - order_delivered_customer_date,
                         order_purchase_timestamp - order_delivered_customer_date]))::BIGINT
               AS seconds_early
    FROM market_orders
)
SELECT * FROM gaps WHERE seconds_early > 0
UNION ALL
SELECT order_id, 'no_purchase_time', NULL FROM dated_orders WHERE purchase_date IS NULL
UNION ALL
SELECT order_id, if(delivered_date IS NULL, 'delivered_without_time', 'time_without_delivered'),
       NULL
FROM dated_orders
WHERE (order_status = 'delivered') = (delivered_date IS NULL)
