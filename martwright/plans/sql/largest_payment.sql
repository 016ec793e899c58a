SELECT order_id,
       count(*) OVER (PARTITION BY order_id) AS payments,
       (sum(payment_value) OVER (PARTITION BY order_id))::DECIMAL(20, 2) AS amount_paid,
       payment_type, payment_installments
FROM (SELECT * REPLACE (lower(trim(payment_type, ' ')) AS payment_type) FROM order_payments)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY payment_value DESC NULLS LAST, payment_sequential NULLS FIRST,
             payment_type NULLS FIRST, payment_installments NULLS FIRST
) = 1
