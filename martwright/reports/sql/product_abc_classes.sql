SELECT product_id, row_number() OVER ranking AS position, revenue,
       (sum(revenue) OVER ranking)::DECIMAL(20, 2) AS running_revenue,
       CASE WHEN running_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN running_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(price)::DECIMAL(20, 2) AS revenue FROM sold_items GROUP BY ALL)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
