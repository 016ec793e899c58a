SELECT lower(trim(payment_type, ' ')) AS payment_type FROM order_payments
EXCEPT
SELECT NULL
