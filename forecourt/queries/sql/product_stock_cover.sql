-- uses: completed_orders
SELECT
    product_id,
    product_type,
    quantity,
    (quantity::BIGINT * price * 0.01)::DECIMAL(28, 2) AS stock_value,
    coalesce(sold, 0) AS units_sold,
    ((quantity::BIGINT * 30 * 200 + sold) // (2 * sold) * 0.01)::DECIMAL(18, 2) AS days_of_cover
FROM production_products
LEFT JOIN (
    SELECT product_id, count(*) AS sold FROM completed_orders WHERE month = '2025-06' GROUP BY ALL
) USING (product_id)
