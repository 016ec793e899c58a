SELECT * FROM products AS p (product_id, product_category_name, name_length, description_length,
                             photos_qty, weight_g, length_cm, height_cm, width_cm)
