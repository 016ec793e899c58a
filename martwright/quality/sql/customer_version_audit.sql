WITH paired AS (
    SELECT order_id, customer_unique_id, purchase_date,
           [customer_zip, customer_city, customer_state] AS own,
           min(start_date) FILTER (
               [zip_code_prefix, city, state] = [customer_zip, customer_city, customer_state]
           ) AS own_start_date,
           last([zip_code_prefix, city, state] ORDER BY start_date, zip_code_prefix, city, state)
               AS ruling,
           max(start_date) AS valid_start_date
    FROM placed_orders JOIN first_seen USING (customer_unique_id)
    WHERE start_date <= purchase_date
    GROUP BY ALL
)
SELECT order_id, customer_unique_id, purchase_date, own[1] AS own_zip, own_start_date,
       ruling[1] AS valid_zip, ruling[2] AS valid_city, ruling[3] AS valid_state, valid_start_date
FROM paired
WHERE own != ruling
