SELECT year, sum(price)::DECIMAL(20, 2) AS revenue FROM sold_items GROUP BY ALL
