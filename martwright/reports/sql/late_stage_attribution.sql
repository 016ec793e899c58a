WITH delivered AS (
    SELECT order_id, customer_region, is_late, review_score, sum(price) AS revenue,
           order_approved_at::DATE - purchase_date AS approval,
           order_delivered_carrier_date::DATE - order_approved_at::DATE AS handling,
           delivered_date - order_delivered_carrier_date::DATE AS transit
    FROM sold_items
    WHERE delivered_date IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT customer_region,
           list(approval ORDER BY approval)[(count(*) + 1) // 2] AS usual_approval,
           list(handling ORDER BY handling)[(count(*) + 1) // 2] AS usual_handling,
           list(transit ORDER BY transit)[(count(*) + 1) // 2] AS usual_transit
    FROM delivered
    WHERE is_late = 0 AND approval + handling + transit IS NOT NULL
    GROUP BY ALL
), late AS (
    SELECT *, approval - usual_approval AS a, handling - usual_handling AS h,
           transit - usual_transit AS t, if(a + h + t IS NULL, NULL, greatest(a, h, t)) AS excess
    FROM delivered LEFT JOIN usual USING (customer_region)
    WHERE is_late = 1
)
SELECT customer_region,
       CASE excess WHEN a THEN 'approval' WHEN h THEN 'handling' WHEN t THEN 'transit'
                   ELSE 'unknown' END AS stage,
       count(*) AS late_orders, sum(revenue)::DECIMAL(20, 2) AS revenue,
       avg(excess) AS avg_excess_days, avg(review_score) AS avg_review
FROM late
GROUP BY ALL
