SELECT zip_code_prefix, count(*) AS points, count(DISTINCT g) AS distinct_points,
       min(latitude) AS latitude, min(longitude) AS longitude
FROM geolocation g JOIN geo_centroid ON zip_code_prefix = geolocation_zip_code_prefix
GROUP BY ALL
