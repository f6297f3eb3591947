-- uses: dim_customer, dim_fuel, dim_trailer, dim_product
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY natural_id) AS key_number
FROM (
    SELECT 'dim_customer', customer_id, customer_key FROM dim_customer
    UNION ALL SELECT 'dim_fuel', fuel_id, fuel_key FROM dim_fuel
    UNION ALL SELECT 'dim_trailer', trailer_id, trailer_key FROM dim_trailer
    UNION ALL SELECT 'dim_product', product_id, product_key FROM dim_product
) AS keys(dimension, natural_id, surrogate_key)
