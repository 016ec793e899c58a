WITH later AS (
    SELECT customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
           lower(trim(customer_city, ' ')) AS city, upper(customer_state) AS state,
           min(order_purchase_timestamp::DATE) AS new_start
    FROM order_states JOIN order_customers USING (customer_id)
    WHERE is_newest
    GROUP BY ALL
), second_run AS (
    SELECT *, lead(new_start) OVER history - 1 AS new_end,
           lead(1) OVER history IS NULL AS now_current
    FROM later
    WINDOW history AS (
        PARTITION BY customer_unique_id ORDER BY new_start NULLS FIRST, zip_code_prefix, city, state
    )
)
SELECT customer_unique_id, zip_code_prefix, city, state,
       if(s.is_current IS NULL, new_start, s.start_date) AS start_date, new_end AS end_date,
       now_current AS is_current, if(s.is_current IS NULL, 'inserted', 'updated') AS action
FROM second_run
LEFT JOIN validity_intervals s USING (customer_unique_id, zip_code_prefix, city, state)
WHERE s.is_current IS DISTINCT FROM now_current OR s.end_date IS DISTINCT FROM new_end
