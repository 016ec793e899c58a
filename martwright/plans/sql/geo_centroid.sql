SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       avg(geolocation_lat) FILTER (isfinite(geolocation_lat)) AS latitude,
       avg(geolocation_lng) FILTER (isfinite(geolocation_lng)) AS longitude
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY ALL
