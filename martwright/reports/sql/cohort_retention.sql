WITH joined AS (
    SELECT *, min(purchase_date) OVER (PARTITION BY customer_unique_id) AS first_date
    FROM sold_items
    WHERE purchase_date IS NOT NULL
), cells AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
           date_diff('month', first_date, purchase_date)::INT AS months_since,
           count(DISTINCT customer_unique_id) AS active_customers,
           sum(price)::DECIMAL(20, 2) AS revenue
    FROM joined
    GROUP BY ALL
)
SELECT cohort_month, months_since, active_customers,
       first_value(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since)
           AS cohort_size,
       active_customers / cohort_size AS retention, revenue
FROM cells
