SELECT * FROM dim_product
UNION ALL
SELECT product_id, (SELECT count(*) FROM products) + row_number() OVER (ORDER BY md5(product_id)),
       * EXCLUDE (is_update, product_id)
FROM product_attributes ANTI JOIN products USING (product_id)
