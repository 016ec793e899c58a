SELECT product_id, row_number() OVER (ORDER BY md5(product_id)) AS product_key,
       * EXCLUDE (is_update, product_id)
FROM product_attributes
WHERE NOT is_update
