WITH cells AS (
    SELECT *, f[field_no] AS cell
    FROM csv_fields JOIN source_columns ON table_name = target_table
    WHERE f IS NOT NULL
), vetted AS (
    SELECT *, CASE kind
        WHEN 'int' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INT) IS NOT NULL
        WHEN 'money' THEN regexp_full_match(cell, '-?\d{1,8}(\.\d\d?)?')
        WHEN 'double' THEN regexp_full_match(cell, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                           AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
        WHEN 'time' THEN length(cell) = 19
                         AND try_cast(cell AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM cell
        ELSE true END AS is_valid
    FROM cells
)
SELECT record_id, column_name, file_name, record_no,
       CASE WHEN cell IS NULL THEN if(required, 'missing', NULL)
            WHEN length(cell) > width THEN 'too_long'
            WHEN NOT is_valid THEN 'bad_value' END AS fault
FROM vetted
WHERE fault IS NOT NULL
UNION ALL
SELECT record_id, NULL, file_name, record_no, 'malformed' FROM csv_fields WHERE f IS NULL
