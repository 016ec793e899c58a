WITH held AS (
    SELECT table_name, cells ->> column_name, cells ->> 'order_item_id', count(cells) AS n
    FROM source_columns LEFT JOIN source_rows USING (table_name)
    WHERE field_no = 1 AND required
    GROUP BY ALL
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 1) AS repeated_keys
FROM held
GROUP BY ALL
