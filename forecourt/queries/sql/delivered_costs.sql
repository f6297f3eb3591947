-- Each period's production orders, costed, before any calendar is applied.
-- uses: delivered_orders
SELECT
    o.* EXCLUDE (is_clean, is_promoted),
    concat_ws(' ', buyer.content[1], buyer.content[2]) AS full_name,
    sale.content[1] AS fuel_type,
    (sale.content[2]::BIGINT * sale.content[3]::BIGINT * 0.01)::DECIMAL(18, 2) AS fuel_cost,
    (coalesce(item.content[3]::BIGINT, 0) * 0.01)::DECIMAL(18, 2) AS product_cost,
    if(trailer_id IS NULL, 0, 50)::DECIMAL(18, 2) AS trailer_cost,
    (fuel_cost + product_cost + trailer_cost)::DECIMAL(18, 2) AS total_cost
FROM delivered_orders o
JOIN archived_parents buyer
    ON (buyer.period, buyer.entity, buyer.id) = (o.period, 'customers', customer_id)
JOIN archived_parents sale ON (sale.period, sale.entity, sale.id) = (o.period, 'fuel', fuel_id)
LEFT JOIN archived_parents item
    ON (item.period, item.entity, item.id) = (o.period, 'products', product_id)
WHERE is_promoted
