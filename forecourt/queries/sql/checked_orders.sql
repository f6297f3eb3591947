-- Staged orders with the first parent that fails them in cleaning, and the first in promotion.
-- uses: clean_customers, clean_fuel, clean_trailers, clean_products
-- uses: production_customers, production_fuel, promote_trailers, production_products
SELECT
    *,
    CASE
        WHEN customer_id <> ALL (SELECT customer_id FROM clean_customers) THEN 'customer'
        WHEN fuel_id <> ALL (SELECT fuel_id FROM clean_fuel) THEN 'fuel'
        WHEN trailer_id IS NOT NULL AND trailer_id <> ALL (SELECT trailer_id FROM clean_trailers)
            THEN 'trailer'
        WHEN product_id IS NOT NULL AND product_id <> ALL (SELECT product_id FROM clean_products)
            THEN 'product'
    END AS fails_cleaning,
    CASE
        WHEN NOT EXISTS (FROM production_customers p WHERE p.customer_id = o.customer_id)
            THEN 'customer'
        WHEN NOT EXISTS (FROM production_fuel p WHERE p.fuel_id = o.fuel_id) THEN 'fuel'
        WHEN trailer_id IS NOT NULL
            AND NOT EXISTS (FROM promote_trailers p WHERE p.trailer_id = o.trailer_id)
            THEN 'trailer'
        WHEN product_id IS NOT NULL
            AND NOT EXISTS (FROM production_products p WHERE p.product_id = o.product_id)
            THEN 'product'
    END AS fails_promotion
FROM stg_orders o
