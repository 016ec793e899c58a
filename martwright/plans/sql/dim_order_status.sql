WITH members AS (
    SELECT lower(trim(raw, ' ')) AS order_status, min(run) AS added_in_run
    FROM (
        SELECT 'unknown' AS raw, 0 AS run
        UNION ALL SELECT order_status, 1 FROM market_orders
        UNION ALL SELECT order_status, 2 FROM order_updates
    )
    GROUP BY ALL
)
SELECT order_status,
       if(added_in_run = 0, -1, row_number() OVER (ORDER BY added_in_run, md5(order_status)) - 1)
           AS status_key,
       if(added_in_run = 2, NULL, status_key) AS key_before,
       added_in_run
FROM members
