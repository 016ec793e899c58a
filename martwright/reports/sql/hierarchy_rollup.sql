SELECT ['product_category', 'customer_state', 'customer_region', 'total']
           [1 + bit_count(grouping(customer_region, customer_state, product_category))] AS level,
       customer_region, customer_state, product_category,
       sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS items
FROM sold_items
GROUP BY ROLLUP (customer_region, customer_state, product_category)
HAVING items > 0
