SELECT ['day', 'month', 'quarter', 'year', 'total']
           [1 + bit_count(grouping(year, quarter_no, month_no, full_date))] AS level,
       year, quarter_no, month_no, full_date, sum(price)::DECIMAL(20, 2) AS revenue,
       sum(freight_value)::DECIMAL(20, 2) AS freight, count(*) AS items,
       count(*) FILTER (is_first_item) AS orders
FROM (
    SELECT *, quarter(purchase_date)::INT AS quarter_no, month(purchase_date)::INT AS month_no,
           purchase_date AS full_date
    FROM sold_items
)
GROUP BY ROLLUP (year, quarter_no, month_no, full_date)
HAVING items > 0
