-- uses: checked_orders
WITH parent_rows(entity, id, is_unusable, is_promoted) AS (
    SELECT 'customers', customer_id, false,
        customer_id IN (SELECT customer_id FROM production_customers)
    FROM clean_customers
    UNION ALL
    SELECT 'fuel', fuel_id, false, fuel_id IN (SELECT fuel_id FROM production_fuel)
    FROM clean_fuel
    UNION ALL
    SELECT 'products', product_id, false, product_id IN (SELECT product_id FROM production_products)
    FROM clean_products
    UNION ALL
    SELECT 'trailers', trailer_id,
        registry_number IS NOT NULL AND (
            NOT regexp_full_match(registry_number, '[0-9]+')
            OR try_cast(registry_number AS INTEGER) IS NULL
        ),
        trailer_id IN (SELECT trailer_id FROM promote_trailers)
    FROM clean_trailers
), reasons(entity, reason) AS (
    SELECT
        entity,
        CASE
            WHEN is_unusable THEN 'unusable_registry_number'
            WHEN id IS NULL THEN 'missing_id'
            WHEN NOT is_promoted THEN 'conflicting_id'
        END
    FROM parent_rows
    UNION ALL
    SELECT 'orders', 'missing_' || fails_promotion FROM checked_orders WHERE fails_cleaning IS NULL
)
SELECT entity, reason, count(*) AS row_count FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
