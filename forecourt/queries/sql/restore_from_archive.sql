-- uses: delivered_costs
SELECT
    order_id,
    order_status,
    total_cost,
    order_date AS full_date,
    isodow(order_date) > 5 AS is_weekend,
    customer_id,
    full_name,
    product_id,
    CASE
        WHEN item.content[1] IN ('engine oil', 'windshield fluid', 'car bulb') THEN 'Car Maintenance'
        WHEN product_id IS NOT NULL THEN 'Convenience Items'
    END AS category,
    trailer.id AS trailer_id,
    trailer.content[1] AS registry_number,
    fuel_id,
    fuel_type
FROM delivered_costs o
LEFT JOIN archived_parents item
    ON (item.period, item.entity, item.id) = (o.period, 'products', product_id)
LEFT JOIN (FROM archived_parents WHERE content[1] IS NOT NULL) trailer
    ON (trailer.period, trailer.entity, trailer.id) = (o.period, 'trailers', o.trailer_id)
WHERE o.period = '2025_04' AND order_date BETWEEN DATE '2022-05-01' AND DATE '2026-05-01'
