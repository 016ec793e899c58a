SELECT *, 0::DECIMAL(20, 2) AS expected, actual = 0 AS passed
FROM (
    SELECT unnest(['unknown_payment_rows', 'no_purchase_date', 'no_review_rows']) AS check_name,
           unnest([count(*) FILTER (payment_type = 'unknown'), count(*) - count(purchase_date),
                   count(*) - count(review_score)])::DECIMAL(20, 2) AS actual
    FROM sold_items
)
