WITH loaded AS (
    SELECT [coalesce(sum(price), 0), coalesce(sum(freight_value), 0),
            count(*) FILTER (is_first_item), count(DISTINCT order_id)] AS figures
    FROM sold_items
), sourced AS (
    SELECT [coalesce(sum(price), 0), coalesce(sum(freight_value), 0),
            count(DISTINCT order_id), count(DISTINCT order_id)] AS figures
    FROM order_items
)
SELECT *, actual = expected AS passed
FROM (
    SELECT unnest(['total_price', 'total_freight', 'first_items', 'distinct_orders']) AS check_name,
           unnest((SELECT figures FROM loaded))::DECIMAL(20, 2) AS actual,
           unnest((SELECT figures FROM sourced))::DECIMAL(20, 2) AS expected
)
