WITH monthly AS (
    SELECT product_category, customer_region, date_trunc('month', purchase_date) AS first_day,
           sum(price) AS amount
    FROM sold_items
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT product_category, customer_region,
           unnest(generate_series(min(first_day), (SELECT max(first_day) FROM monthly),
                                  INTERVAL 1 MONTH)) AS first_day
    FROM monthly
    GROUP BY product_category, customer_region
), filled AS (
    SELECT product_category, customer_region, strftime(first_day, '%Y-%m') AS year_month,
           coalesce(amount, 0)::DECIMAL(20, 2) AS revenue
    FROM grid LEFT JOIN monthly USING (product_category, customer_region, first_day)
)
SELECT *, (sum(revenue) OVER timeline)::DECIMAL(20, 2) AS running_revenue,
       (sum(revenue) OVER (timeline ROWS 2 PRECEDING))::DECIMAL(20, 2) AS revenue_3_months,
       (revenue - lag(revenue) OVER timeline)::DOUBLE / nullif(lag(revenue) OVER timeline, 0)
           AS month_growth,
       (revenue - lag(revenue, 12) OVER timeline)::DOUBLE
           / nullif(lag(revenue, 12) OVER timeline, 0) AS year_growth
FROM filled
WINDOW timeline AS (PARTITION BY product_category, customer_region ORDER BY year_month)
