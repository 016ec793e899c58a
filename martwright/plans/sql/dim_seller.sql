SELECT seller_id, row_number() OVER (ORDER BY md5(seller_id)) AS seller_key,
       seller_zip_code_prefix AS zip_code_prefix, lower(trim(seller_city, ' ')) AS city,
       upper(seller_state) AS state, coalesce(region, 'Unknown') AS region, latitude, longitude
FROM sellers
LEFT JOIN state_regions ON state = upper(seller_state)
LEFT JOIN geo_centroid ON zip_code_prefix = seller_zip_code_prefix
