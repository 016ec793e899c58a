-- The derived attributes of the listings in the first extract and in the later one.
SELECT is_update, product_id,
       if(trim(category, ' ') != '', category, 'unknown') AS category_name_pt,
       coalesce(
           (SELECT min(product_category_name_english) FROM category_translation
            WHERE lower(rtrim(product_category_name, ' ')) = lower(rtrim(category, ' '))),
           category_name_pt
       ) AS category_name_en,
       name_length, description_length, photos_qty, weight_g, length_cm, height_cm, width_cm,
       try_cast(length_cm::HUGEINT * height_cm * width_cm AS BIGINT) AS volume_cm3,
       coalesce(['Light', 'Medium', 'Heavy'][1 + (weight_g >= 500)::INT + (weight_g >= 5000)::INT],
                'Unknown') AS weight_class
FROM (SELECT false, * FROM products UNION ALL SELECT true, * FROM product_updates)
    AS p (is_update, product_id, category, name_length, description_length, photos_qty, weight_g,
          length_cm, height_cm, width_cm)
