SELECT customer_region, payment_type, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_region) AS share
FROM sold_items
WHERE is_first_item
GROUP BY customer_region, payment_type
