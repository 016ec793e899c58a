-- Without fact_key, whose values are only promised to be unique and positive.
WITH named AS (
    SELECT 1 AS run, order_id FROM payment_updates
    UNION SELECT 1, order_id FROM review_updates
    UNION SELECT 2, order_id FROM item_updates
    UNION SELECT 2, order_id FROM order_updates
    UNION SELECT 2, order_id
          FROM order_items
          JOIN product_updates USING (product_id)
          ANTI JOIN products USING (product_id)
), reloads AS (
    SELECT purchase_date_key // 10000 AS year, count(DISTINCT run) AS runs
    FROM named JOIN order_states USING (order_id)
    WHERE extracted_at IS NULL OR (run = 2 AND is_newest)
    GROUP BY ALL
)
SELECT updated_items.*, coalesce(runs, 0)::INT AS year_reloads
FROM updated_items LEFT JOIN reloads ON year = purchase_date_key // 10000
