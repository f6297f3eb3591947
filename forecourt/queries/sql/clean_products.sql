SELECT * FROM stg_products WHERE coalesce(quantity, 0) >= 0 AND coalesce(price, 1) > 0
