WITH uses AS (
    SELECT DISTINCT order_id, is_late,
           unnest(regexp_extract_all(lower(review_comment_message), '[\pL\pM]+')) AS word
    FROM order_reviews JOIN dated_orders USING (order_id)
    WHERE delivered_date IS NOT NULL
)
SELECT word, count(*) FILTER (is_late = 1) AS late_orders,
       count(*) FILTER (is_late = 0) AS on_time_orders,
       ((late_orders + 1) / (SELECT count(DISTINCT order_id) + 2 FROM uses WHERE is_late = 1))
       / ((on_time_orders + 1) / (SELECT count(DISTINCT order_id) + 2 FROM uses WHERE is_late = 0))
           AS late_lift
FROM uses
GROUP BY word
HAVING count(*) >= 5
