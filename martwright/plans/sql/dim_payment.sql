SELECT payment_type, row_number() OVER (ORDER BY md5(payment_type)) AS payment_key
FROM distinct_members
WHERE payment_type != 'unknown'
UNION ALL
SELECT 'unknown', -1
