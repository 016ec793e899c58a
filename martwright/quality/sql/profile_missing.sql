SELECT table_name, column_name, count(cells) AS row_count,
       count(cells) - count(cells ->> column_name) AS null_count,
       count(*) FILTER (trim(cells ->> column_name, ' ') = '') AS blank_count,
       (null_count + blank_count) / nullif(row_count, 0) AS missing_share
FROM source_columns LEFT JOIN source_rows USING (table_name)
GROUP BY table_name, column_name
