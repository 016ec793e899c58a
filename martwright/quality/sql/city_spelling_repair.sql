-- DuckDB's levenshtein counts bytes, so each pair is first spelt in one-byte characters.
WITH usual AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
           lower(trim(geolocation_city, ' ')) AS usual_city
    FROM geolocation
    WHERE usual_city != ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, usual_city) = 1
), entered AS (
    SELECT customer_zip_code_prefix AS zip_code_prefix, lower(trim(customer_city, ' ')) AS city,
           count(*) AS customer_records
    FROM order_customers
    GROUP BY ALL
), spelt AS (
    SELECT *, array_to_string(list_distinct(string_split(city || usual_city, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS one_byte
    FROM entered JOIN usual USING (zip_code_prefix)
)
SELECT zip_code_prefix, city, usual_city,
       levenshtein(translate(city, letters, one_byte),
                   translate(usual_city, letters, one_byte))::INT AS edit_distance,
       customer_records
FROM spelt
WHERE edit_distance BETWEEN 1 AND 3
