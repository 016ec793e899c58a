WITH early AS (
    SELECT customer_unique_id, customer_zip AS zip_code_prefix, customer_city AS city,
           customer_state AS state, min(purchase_date) AS old_start
    FROM placed_orders
    WHERE order_approved_at < TIMESTAMP '2018-01-01'
    GROUP BY ALL
), first_run AS (
    SELECT *, lead(old_start) OVER history - 1 AS old_end,
           lead(1) OVER history IS NULL AS was_current
    FROM early
    WINDOW history AS (
        PARTITION BY customer_unique_id ORDER BY old_start NULLS FIRST, zip_code_prefix, city, state
    )
)
SELECT customer_unique_id, zip_code_prefix, city, state,
       row_number() OVER (
           ORDER BY was_current IS NULL,
                    md5(concat_ws(chr(31), customer_unique_id, zip_code_prefix, city, state))
       ) AS customer_key,
       if(was_current IS NULL, NULL, customer_key) AS key_before,
       if(was_current IS NULL, start_date, old_start) AS start_date, end_date, is_current,
       CASE WHEN was_current IS NULL THEN 'inserted'
            WHEN was_current != is_current OR old_end IS DISTINCT FROM end_date THEN 'revised'
            ELSE 'unchanged' END AS action
FROM validity_intervals LEFT JOIN first_run USING (customer_unique_id, zip_code_prefix, city, state)
