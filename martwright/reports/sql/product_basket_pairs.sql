WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.holding AS orders_a, b.holding AS orders_b,
       count(*) / a.holding * (SELECT count(DISTINCT order_id) FROM baskets) / b.holding AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 2
