WITH people AS (
    SELECT customer_unique_id,
           (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
           count(DISTINCT order_id) AS orders, sum(price)::DECIMAL(20, 2) AS revenue
    FROM sold_items
    WHERE purchase_date IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM people
