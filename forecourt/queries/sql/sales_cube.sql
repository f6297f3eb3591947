-- uses: completed_orders
SELECT
    quarter,
    fuel_type,
    category,
    count(*) AS order_count,
    sum(fuel_cost)::DECIMAL(28, 2) AS fuel_revenue,
    sum(product_cost)::DECIMAL(28, 2) AS product_revenue,
    sum(trailer_cost)::DECIMAL(28, 2) AS trailer_revenue,
    sum(total_cost)::DECIMAL(28, 2) AS total_revenue
FROM (
    SELECT
        * REPLACE (coalesce(category, 'No Product') AS category),
        year(order_date) || '-Q' || quarter(order_date) AS quarter
    FROM completed_orders
)
GROUP BY CUBE (quarter, fuel_type, category)
HAVING order_count > 0
