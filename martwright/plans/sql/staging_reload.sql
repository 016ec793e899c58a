SELECT table_name, count(cells) AS row_count, count(DISTINCT cells::VARCHAR) AS distinct_rows,
       null_cells
FROM (SELECT table_name, sum(null_count)::BIGINT AS null_cells FROM profile_missing GROUP BY ALL)
LEFT JOIN source_rows USING (table_name)
GROUP BY ALL
