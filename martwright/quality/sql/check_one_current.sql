WITH seen AS (
    SELECT if(purchase_date < DATE '2018-01-01', 1, 2) AS run, customer_unique_id,
           [customer_zip, customer_city, customer_state] AS address, min(purchase_date) AS since
    FROM placed_orders
    GROUP BY ALL
), marked AS (
    SELECT *, lead(1) OVER (
        PARTITION BY run, customer_unique_id ORDER BY since NULLS FIRST, address
    ) IS NULL AS is_last
    FROM seen
), kept AS (
    SELECT customer_unique_id, address, arg_max(is_last, run) AS is_current FROM marked GROUP BY ALL
)
SELECT customer_unique_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions
FROM kept
GROUP BY ALL
HAVING current_versions != 1
