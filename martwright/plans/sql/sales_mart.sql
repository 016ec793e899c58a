SELECT purchase_date, year, 'Q' || quarter(purchase_date) AS quarter_name,
       coalesce(monthname(purchase_date), 'Unknown') AS month_name, year_month, customer_unique_id,
       customer_region, customer_state, customer_city, product_category, seller_id, seller_state,
       payment_type, order_status, order_id, price, freight_value,
       price + freight_value AS item_total, payment_installments, review_score, 1 AS item_count,
       is_first_item
FROM sold_items
