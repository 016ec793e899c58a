-- The data records whose only faults, if any, are missing values.
SELECT * FROM csv_fields
WHERE record_id NOT IN (SELECT record_id FROM strict_conform WHERE fault != 'missing')
