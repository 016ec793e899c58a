SELECT product_id, weight_g, weight_class FROM dim_product
