SELECT order_id, COLUMNS('_date_key$') FROM fact_order_fulfillment
