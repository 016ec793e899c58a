WITH trips AS (
    SELECT weight_class, freight_value, delivery_days,
           sin(radians(a.latitude)) * sin(radians(b.latitude))
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * cos(radians(a.longitude - b.longitude)) AS cosine
    FROM sold_items
    LEFT JOIN geo_centroid a ON a.zip_code_prefix = seller_zip
    LEFT JOIN geo_centroid b ON b.zip_code_prefix = customer_zip
    WHERE delivered_date IS NOT NULL
)
SELECT CASE WHEN cosine IS NULL THEN -1
            WHEN cosine <= cos(2000 / 6371) THEN 2000
            WHEN cosine <= cos(1000 / 6371) THEN 1000
            WHEN cosine <= cos(300 / 6371) THEN 300
            WHEN cosine <= cos(100 / 6371) THEN 100
            ELSE 0 END AS band_km,
       weight_class, count(*) AS items, avg(freight_value) AS avg_freight,
       avg(delivery_days) AS avg_days
FROM trips
GROUP BY ALL
