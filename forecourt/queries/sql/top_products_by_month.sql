-- uses: completed_orders
SELECT
    month,
    category,
    product_id,
    product_type,
    count(*) AS units,
    sum(product_cost)::DECIMAL(28, 2) AS revenue,
    rank() OVER (PARTITION BY month, category ORDER BY revenue DESC) AS rnk
FROM completed_orders
WHERE product_id IS NOT NULL
GROUP BY month, category, product_id, product_type
QUALIFY rnk <= 3
