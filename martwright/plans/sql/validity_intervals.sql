SELECT *, lead(start_date) OVER history - 1 AS end_date, lead(1) OVER history IS NULL AS is_current
FROM first_seen
WINDOW history AS (
    PARTITION BY customer_unique_id ORDER BY start_date NULLS FIRST, zip_code_prefix, city, state
)
