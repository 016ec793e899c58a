SELECT table_name, column_name, null_count
FROM profile_missing JOIN source_columns USING (table_name, column_name)
WHERE required
