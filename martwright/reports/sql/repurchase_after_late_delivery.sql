WITH firsts AS (
    SELECT * FROM placed_orders
    WHERE purchase_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id
    ) = 1
)
SELECT f.is_late, count(DISTINCT f.customer_unique_id) AS people,
       count(DISTINCT o.customer_unique_id) AS repeat_buyers, repeat_buyers / people AS repeat_rate
FROM firsts f
LEFT JOIN placed_orders o
    ON o.customer_unique_id = f.customer_unique_id AND o.order_id != f.order_id
    AND o.purchase_date BETWEEN f.delivered_date + 1 AND f.delivered_date + 90
WHERE f.delivered_date + 90 <= (SELECT max(purchase_date) FROM placed_orders)
GROUP BY f.is_late
