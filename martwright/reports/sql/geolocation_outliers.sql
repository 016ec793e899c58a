WITH centred AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat,
           geolocation_lng AS lng,
           median(lat) OVER (PARTITION BY zip_code_prefix) AS median_lat,
           median(lng) OVER (PARTITION BY zip_code_prefix) AS median_lng
    FROM geolocation
    WHERE zip_code_prefix IS NOT NULL AND isfinite(lat) AND isfinite(lng)
), vetted AS (
    SELECT *, sin(radians(lat)) * sin(radians(median_lat))
              + cos(radians(lat)) * cos(radians(median_lat)) * cos(radians(lng - median_lng))
              < cos(100 / 6371) AS stray
    FROM centred
)
SELECT zip_code_prefix, count(*) AS points, median_lat, median_lng,
       count(*) FILTER (stray) AS outliers, avg(lat) FILTER (NOT stray) AS clean_lat,
       avg(lng) FILTER (NOT stray) AS clean_lng
FROM vetted
GROUP BY ALL
