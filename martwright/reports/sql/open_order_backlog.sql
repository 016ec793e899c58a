WITH live AS (
    SELECT * FROM placed_orders
    WHERE purchase_date IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
), days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
        AS full_date
    FROM live
), grid AS (
    SELECT customer_region, unnest((SELECT list(full_date) FROM days)) AS full_date
    FROM (SELECT DISTINCT customer_region FROM live)
)
SELECT g.customer_region, full_date, count(order_id) AS open_orders,
       count(*) FILTER (estimated_date < full_date) AS overdue_orders,
       avg(full_date - purchase_date) AS avg_age_days
FROM grid g
LEFT JOIN live o
    ON o.customer_region = g.customer_region AND purchase_date <= full_date
    AND full_date < coalesce(delivered_date, DATE 'infinity')
GROUP BY ALL
