SELECT product_id, k.product_key, b.product_key AS key_before, a.* EXCLUDE (is_update, product_id),
       coalesce(c.action, if(a.is_update, 'unchanged', 'kept')) AS action
FROM product_attributes a
JOIN insert_if_new k USING (product_id)
LEFT JOIN dim_product b USING (product_id)
LEFT JOIN scd1_merge c USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY a.is_update DESC) = 1
