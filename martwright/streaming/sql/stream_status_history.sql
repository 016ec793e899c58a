WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at)
              - row_number() OVER (PARTITION BY order_id, status ORDER BY extracted_at) AS spell
    FROM (
        SELECT DISTINCT order_id, extracted_at, lower(trim(order_status, ' ')) AS status
        FROM order_updates
    )
)
SELECT order_id, min(extracted_at) AS valid_from, status AS order_status,
       lead(min(extracted_at)) OVER (PARTITION BY order_id ORDER BY min(extracted_at)) AS valid_to,
       count(*) AS extracts
FROM numbered
GROUP BY order_id, status, spell
