-- uses: checked_orders
SELECT entity, outcome, count(*) AS row_count
FROM (
    SELECT 'customers', if(first_name || last_name IS NULL, 'missing_name', 'kept')
    FROM stg_customers
    UNION ALL
    SELECT 'fuel', if(fuel_type || amount || fuel_price IS NULL, 'missing_value', 'kept')
    FROM stg_fuel
    UNION ALL
    SELECT
        'trailers',
        CASE
            WHEN trailer_status IS NULL THEN 'missing_status'
            WHEN trailer_status NOT IN ('rented', 'reserved') OR start_date <= end_date THEN 'kept'
            ELSE 'bad_rental_dates'
        END
    FROM stg_trailers
    UNION ALL
    SELECT 'products', if(quantity < 0 OR price <= 0, 'bad_stock_or_price', 'kept')
    FROM stg_products
    UNION ALL
    SELECT 'orders', coalesce('unknown_' || fails_cleaning, 'kept') FROM checked_orders
) AS outcomes(entity, outcome)
GROUP BY ALL
