SELECT order_status, status_key FROM dim_order_status WHERE added_in_run = 2
