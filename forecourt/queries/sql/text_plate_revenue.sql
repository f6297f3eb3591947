-- uses: completed_orders
SELECT
    month,
    count(standard) AS standard_orders,
    coalesce(sum(standard), 0)::DECIMAL(28, 2) AS standard_revenue,
    count(text_plate) AS text_plate_orders,
    coalesce(sum(text_plate), 0)::DECIMAL(28, 2) AS text_plate_revenue,
    (text_plate_revenue - standard_revenue)::DECIMAL(28, 2) AS lost_revenue
FROM (
    SELECT month, total_cost AS standard, NULL AS text_plate FROM completed_orders
    UNION ALL
    SELECT
        strftime(order_date, '%Y-%m'),
        NULL,
        (amount::BIGINT * fuel_price + coalesce(price, 0) + if(trailer_id IS NULL, 0, 5000)) * 0.01
    FROM stg_orders o
    JOIN production_customers USING (customer_id)
    JOIN production_fuel USING (fuel_id)
    LEFT JOIN production_products p ON p.product_id = o.product_id
    WHERE order_status = 'completed'
      AND order_date BETWEEN DATE '2022-07-30' AND DATE '2026-07-30'
      AND o.product_id IS NOT DISTINCT FROM p.product_id
      AND (trailer_id IS NULL OR trailer_id IN (
          SELECT trailer_id
          FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM clean_trailers)
          GROUP BY ALL
          HAVING count(*) = 1
      ))
)
GROUP BY month
