SELECT purchase_date, customer_region, count(*) AS items, count(*) FILTER (is_first_item) AS orders,
       sum(price)::DECIMAL(20, 2) AS revenue, sum(freight_value)::DECIMAL(20, 2) AS freight
FROM sold_items
GROUP BY ALL
