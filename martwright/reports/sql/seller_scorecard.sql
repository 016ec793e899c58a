SELECT seller_id, count(order_id) AS items, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date)
           AS missed_deadline_items,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (delivered_date IS NOT NULL) AS delivered_orders,
       count(DISTINCT order_id) FILTER (is_late = 1) AS late_orders,
       avg(review_score) FILTER (line = 1) AS avg_review
FROM sellers
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) AS line FROM sold_items
) USING (seller_id)
GROUP BY ALL
