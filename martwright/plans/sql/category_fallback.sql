SELECT category_name_pt, category_name_en, count(*) AS products FROM dim_product GROUP BY ALL
