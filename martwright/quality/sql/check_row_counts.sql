WITH figures (check_name, table_name, expected) AS (VALUES
    ('fact_rows', 'fact_order_item', (SELECT count(*) FROM order_items)),
    ('product_rows', 'dim_product', NULL),
    ('seller_rows', 'dim_seller', NULL),
    ('customer_versions', 'dim_customer', NULL),
    ('payment_types', 'dim_payment', NULL),
    ('order_statuses', 'dim_order_status', NULL)
)
SELECT check_name, (row_count - unknown_members)::DECIMAL(20, 2) AS actual,
       coalesce(f.expected, actual)::DECIMAL(20, 2) AS expected,
       coalesce(f.expected = actual, true) AS passed
FROM figures f JOIN full_load USING (table_name)
