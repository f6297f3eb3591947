SELECT
    column_name,
    bad_value,
    count(*) AS row_count,
    [v FOR v IN allowed IF lower(v) = lower(trim(bad_value, ' '))][1] AS likely_value
FROM (
    SELECT 'customer_status', customer_status, ['active', 'inactive', 'blocked'] FROM stg_customers
    UNION ALL
    SELECT 'fuel_type', fuel_type, ['PB95', 'diesel', 'PB98', 'LPG'] FROM stg_fuel
    UNION ALL
    SELECT 'trailer_status', trailer_status, ['available', 'rented', 'in_service', 'reserved']
    FROM stg_trailers
    UNION ALL
    SELECT 'order_status', order_status, ['placed', 'paid', 'in_progress', 'completed', 'canceled']
    FROM stg_orders
) AS coded(column_name, bad_value, allowed)
WHERE NOT list_contains(allowed, bad_value)
GROUP BY column_name, bad_value, allowed
