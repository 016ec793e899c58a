SELECT product_category,
       (row_number() OVER (ORDER BY sum(price) DESC, product_category))::INT AS position,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM sold_items
GROUP BY product_category
QUALIFY position <= 10
