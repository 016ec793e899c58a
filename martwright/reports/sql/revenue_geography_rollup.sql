SELECT side,
       ['city', 'state', 'region', 'total'][1 + bit_count(grouping(region, state, city))] AS level,
       region, state, city, sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS items,
       count(DISTINCT order_id) AS orders
FROM (
    SELECT 'customer' AS side, customer_region AS region, customer_state AS state,
           customer_city AS city, order_id, price
    FROM sold_items
    UNION ALL
    SELECT 'seller', seller_region, seller_state, seller_city, order_id, price FROM sold_items
)
GROUP BY side, ROLLUP (region, state, city)
