SELECT order_id, found_status AS order_status, COLUMNS('_date_key$'), COLUMNS('^days_')
FROM order_states
WHERE extracted_at IS NULL
