SELECT grouping(year, customer_region, product_category, payment_type)::INT AS rolled_up,
       year, customer_region, product_category, payment_type,
       sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS items,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers
FROM sold_items
GROUP BY CUBE (year, customer_region, product_category, payment_type)
HAVING items > 0
