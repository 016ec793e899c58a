-- The data records of the CSV delivery with their unquoted fields, null if malformed.
WITH bodies AS (
    SELECT *, regexp_replace(record_text, '\r$', '') || ',' AS body
    FROM csv_records
    JOIN (SELECT DISTINCT table_name, field_count FROM source_columns) ON table_name = target_table
    WHERE record_no != 1
), parted AS (
    SELECT *, regexp_extract_all(body, '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS parts
    FROM bodies
    WHERE body != ','
)
SELECT record_id, target_table, file_name, record_no,
       if(len(parts) = field_count AND array_to_string(parts, ',') || ',' = body,
          [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN parts],
          NULL) AS f
FROM parted
