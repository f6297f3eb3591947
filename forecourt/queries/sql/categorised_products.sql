-- uses: production_products
SELECT
    *,
    if(
        product_type IN ('engine oil', 'windshield fluid', 'car bulb'),
        'Car Maintenance',
        'Convenience Items'
    ) AS category
FROM production_products
