SELECT entity, entity_id, row_count, versions, coalesce(orders, 0) AS orders_affected
FROM (
    SELECT entity, entity_id, count(*) AS row_count, count(DISTINCT content) AS versions
    FROM (
        SELECT 'customers', customer_id, [first_name, last_name, customer_status]
        FROM stg_customers
        UNION ALL
        SELECT 'fuel', fuel_id, [UNPACK(COLUMNS(* EXCLUDE (source_file))::VARCHAR)] FROM stg_fuel
        UNION ALL
        SELECT 'trailers', trailer_id, [UNPACK(COLUMNS(* EXCLUDE (source_file))::VARCHAR)]
        FROM stg_trailers
        UNION ALL
        SELECT 'products', product_id, [UNPACK(COLUMNS(* EXCLUDE (source_file))::VARCHAR)]
        FROM stg_products
        UNION ALL
        SELECT 'orders', order_id, [UNPACK(COLUMNS(* EXCLUDE (source_file, received_at))::VARCHAR)]
        FROM stg_orders
    ) AS staged(entity, entity_id, content)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
    HAVING row_count > 1
)
LEFT JOIN (
    SELECT entity, entity_id, count(*) AS orders
    FROM (
        SELECT
            unnest(['customers', 'fuel', 'trailers', 'products', 'orders']) AS entity,
            unnest([customer_id, fuel_id, trailer_id, product_id, order_id]) AS entity_id
        FROM stg_orders
    )
    GROUP BY ALL
) USING (entity, entity_id)
