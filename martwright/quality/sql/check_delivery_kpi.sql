WITH sums AS (
    SELECT true AS is_loaded, count(delivery_days) AS n, sum(delivery_days) AS days FROM sold_items
    UNION ALL
    SELECT false, count(delivery_days), sum(delivery_days)
    FROM order_items JOIN dated_orders USING (order_id)
), figures AS (
    SELECT is_loaded, unnest(['delivered_items', 'avg_delivery_days']) AS check_name,
           unnest([n, (sign(days) * ((200 * abs(days) + n) // nullif(2 * n, 0)))::BIGINT * 0.01])
               ::DECIMAL(20, 2) AS figure
    FROM sums
)
SELECT check_name, max(figure) FILTER (is_loaded) AS actual,
       max(figure) FILTER (NOT is_loaded) AS expected,
       actual IS NOT DISTINCT FROM expected AS passed
FROM figures
GROUP BY check_name
