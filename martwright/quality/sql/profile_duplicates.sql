WITH sizes (probe, n) AS (VALUES
    ('geolocation_row', array(SELECT count(*) FROM geolocation g GROUP BY g)),
    ('geolocation_zip',
        array(SELECT count(*) FROM geolocation GROUP BY geolocation_zip_code_prefix)),
    ('review_id', array(SELECT count(*) FROM order_reviews GROUP BY review_id)),
    ('review_order', array(SELECT count(*) FROM order_reviews GROUP BY order_id)),
    ('payment_order', array(SELECT count(*) FROM order_payments GROUP BY order_id)),
    ('customer_person', array(SELECT count(*) FROM order_customers GROUP BY customer_unique_id))
)
SELECT probe, coalesce(list_sum(n), 0)::BIGINT AS row_count, len(n) AS distinct_keys,
       row_count - distinct_keys AS surplus_rows, len([k FOR k IN n IF k > 1]) AS repeated_keys,
       coalesce(list_max(n), 0) AS largest_group
FROM sizes
