SELECT customer_region, product_category,
       (row_number() OVER (
           PARTITION BY customer_region, product_category ORDER BY sum(price) DESC, product_id
       ))::INT AS position,
       product_id, sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS items
FROM sold_items
GROUP BY customer_region, product_category, product_id
QUALIFY position <= 5
