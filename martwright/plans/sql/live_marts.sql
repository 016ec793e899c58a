WITH stages AS (
    SELECT 1 AS stage, product_category, order_id, freight_value, review_score,
           delivered_date IS NOT NULL AS is_delivered
    FROM sold_items
    UNION ALL
    SELECT 2, category_name_en, order_id, freight_value, review_score, delivered_date IS NOT NULL
    FROM sold_items JOIN dim_product_upsert USING (product_id)
    UNION ALL
    SELECT 3, category_name_en, order_id, freight_value, review_score, delivered_date_key != -1
    FROM updated_items JOIN dim_product_upsert USING (product_id)
)
SELECT stage, mart, product_category, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(freight_value)::DECIMAL(20, 2) AS freight, count(review_score) AS reviewed_items
FROM (
    SELECT 'sales_mart' AS mart, * FROM stages
    UNION ALL
    SELECT 'delivery_mart', * FROM stages WHERE is_delivered
)
GROUP BY ALL
