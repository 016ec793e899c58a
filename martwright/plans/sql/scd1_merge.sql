SELECT *, if(product_id IN (SELECT product_id FROM products), 'updated', 'inserted') AS action
FROM (
    SELECT * EXCLUDE (is_update) FROM product_attributes WHERE is_update
    EXCEPT
    SELECT * EXCLUDE (is_update) FROM product_attributes WHERE NOT is_update
)
