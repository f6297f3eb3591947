-- uses: promote_orders
SELECT
    entity,
    '2025_06' AS period,
    DATE '2025-07-30' AS load_date,
    names || ',load_date' AS header_line,
    count(fields) AS row_count,
    coalesce(sum(len([1 FOR field IN fields IF coalesce(field, '') = ''])), 0)::BIGINT
        AS empty_fields
FROM (
    VALUES
        ('customers', 'customer_id,first_name,last_name,customer_status'),
        ('fuel', 'fuel_id,fuel_type,amount,fuel_price'),
        ('trailers', 'trailer_id,registry_number,trailer_status,start_date,end_date'),
        ('products', 'product_id,product_type,quantity,price'),
        ('orders', 'order_id,order_status,order_date,customer_id,trailer_id,product_id,fuel_id')
) AS headers(entity, names)
LEFT JOIN (
    SELECT 'customers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM production_customers
    UNION ALL SELECT 'fuel', [UNPACK(COLUMNS(*)::VARCHAR)] FROM production_fuel
    UNION ALL SELECT 'trailers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM promote_trailers
    UNION ALL SELECT 'products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM production_products
    UNION ALL SELECT 'orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM promote_orders
) AS records(entity, fields) USING (entity)
GROUP BY entity, names
