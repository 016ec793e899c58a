SELECT year, year_month, customer_region, customer_state, seller_state, weight_class,
       product_category, order_id, freight_value, delivery_days, delivery_delay_days, is_late,
       review_score
FROM sold_items
WHERE delivered_date IS NOT NULL
