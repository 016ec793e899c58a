SELECT coalesce(strftime(full_date, '%Y%m%d')::INT, -1) AS date_key, full_date,
       coalesce(dayname(full_date), 'Unknown') AS day_name,
       count(*) FILTER (role_no = 1) AS purchased_items,
       count(*) FILTER (role_no = 2) AS delivered_items,
       count(*) FILTER (role_no = 3) AS due_items
FROM (
    SELECT unnest([purchase_date, delivered_date, estimated_date]) AS full_date,
           unnest([1, 2, 3]) AS role_no
    FROM sold_items
)
GROUP BY ALL
