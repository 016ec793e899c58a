SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp,
       order_delivered_customer_date AS delivered_at, delivery_delay_days AS delay_days
FROM order_reviews JOIN dated_orders USING (order_id)
WHERE review_score IN (1, 2) AND is_late = 1
  AND abs(epoch(review_answer_timestamp - order_delivered_customer_date)) <= 336 * 3600
