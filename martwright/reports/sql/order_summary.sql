SELECT order_id, count(seller_id) AS items, count(DISTINCT seller_id) AS sellers,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight,
       coalesce(payments, 0) AS payments, coalesce(amount_paid, 0) AS amount_paid,
       coalesce(payment_type, 'unknown') AS payment_type, coalesce(reviews, 0) AS reviews,
       review_score
FROM market_orders
LEFT JOIN order_items USING (order_id)
LEFT JOIN largest_payment USING (order_id)
LEFT JOIN latest_review USING (order_id)
GROUP BY ALL
