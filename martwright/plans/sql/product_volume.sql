SELECT product_id, length_cm, height_cm, width_cm, volume_cm3 FROM dim_product
