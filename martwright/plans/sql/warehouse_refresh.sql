WITH loads AS (
    SELECT 1 AS run, product_category, order_status, price FROM sold_items
    UNION ALL
    SELECT 2, category_name_en, lower(trim(order_status, ' ')), price
    FROM order_items
    JOIN order_states USING (order_id)
    JOIN order_customers USING (customer_id)
    JOIN dim_product_upsert USING (product_id)
    JOIN sellers USING (seller_id)
    WHERE is_newest
)
SELECT product_category, order_status,
       count(*) FILTER (run = 1) AS items_before,
       sum(if(run = 1, price, 0))::DECIMAL(20, 2) AS revenue_before,
       count(*) FILTER (run = 2) AS items_after,
       sum(if(run = 2, price, 0))::DECIMAL(20, 2) AS revenue_after
FROM loads
GROUP BY ALL
