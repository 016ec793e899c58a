WITH years AS (
    SELECT unnest([2016, 2019]) AS y
    UNION
    SELECT year(unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                        order_delivered_customer_date, order_estimated_delivery_date]))
    FROM market_orders
), days AS (
    SELECT unnest(generate_series(make_date(min(y), 1, 1), make_date(max(y), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS d
    FROM years
    UNION ALL SELECT NULL
)
SELECT coalesce(strftime(d, '%Y%m%d')::INT, -1) AS date_key, d AS full_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter_no, 'Q' || quarter(d) AS quarter_name, month(d)::INT AS month_no,
       coalesce(monthname(d), 'Unknown') AS month_name, strftime(d, '%Y-%m') AS year_month,
       day(d)::INT AS day_of_month, coalesce(dayname(d), 'Unknown') AS day_name,
       weekofyear(d)::INT AS week_of_year, isodow(d) >= 6 AS is_weekend
FROM days
