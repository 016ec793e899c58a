WITH totals AS (
    SELECT ['product', 'category', 'total'][1 + bit_count(grouping(product_category, product_id))]
               AS level,
           product_category, product_id, sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS items
    FROM sold_items
    GROUP BY ROLLUP (product_category, product_id)
    HAVING items > 0
)
SELECT *, revenue::DOUBLE / nullif(CASE level
    WHEN 'category' THEN max(revenue) FILTER (level = 'total') OVER ()
    WHEN 'product' THEN
        max(revenue) FILTER (level = 'category') OVER (PARTITION BY product_category)
END, 0) AS share_of_parent
FROM totals
