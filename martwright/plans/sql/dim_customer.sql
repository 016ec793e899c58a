SELECT customer_unique_id, zip_code_prefix, city, state,
       row_number() OVER (
           ORDER BY md5(concat_ws(chr(31), customer_unique_id, zip_code_prefix, city, state))
       ) AS customer_key,
       coalesce(region, 'Unknown') AS region, latitude, longitude, start_date, end_date, is_current
FROM validity_intervals
LEFT JOIN state_regions USING (state)
LEFT JOIN geo_centroid USING (zip_code_prefix)
