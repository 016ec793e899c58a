SELECT order_id, coalesce(due, 0)::DECIMAL(20, 2) AS amount_due,
       coalesce(paid, 0)::DECIMAL(20, 2) AS amount_paid,
       (amount_paid - amount_due)::DECIMAL(20, 2) AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
            WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM (SELECT order_id, sum(price + freight_value) AS due FROM order_items GROUP BY ALL)
FULL JOIN (
    SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM order_payments GROUP BY ALL
) USING (order_id)
WHERE order_id IS NOT NULL AND due IS DISTINCT FROM paid
