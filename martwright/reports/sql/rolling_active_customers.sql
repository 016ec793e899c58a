WITH days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
        AS full_date
    FROM sold_items
), grid AS (
    SELECT customer_region, unnest((SELECT list(full_date) FROM days)) AS full_date
    FROM (SELECT DISTINCT customer_region FROM sold_items WHERE purchase_date IS NOT NULL)
)
SELECT g.customer_region, full_date, count(DISTINCT customer_unique_id) AS active_customers,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue_30_days
FROM grid g
LEFT JOIN sold_items s
    ON s.customer_region = g.customer_region AND purchase_date BETWEEN full_date - 29 AND full_date
GROUP BY ALL
