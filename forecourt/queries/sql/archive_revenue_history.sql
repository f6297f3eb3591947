-- uses: delivered_costs
SELECT
    period,
    count(*) AS order_count,
    sum(fuel_cost)::DECIMAL(28, 2) AS fuel_revenue,
    sum(product_cost)::DECIMAL(28, 2) AS product_revenue,
    sum(trailer_cost)::DECIMAL(28, 2) AS trailer_revenue,
    sum(total_cost)::DECIMAL(28, 2) AS total_revenue,
    (total_revenue - lag(total_revenue) OVER (ORDER BY period))::DECIMAL(28, 2) AS revenue_change
FROM delivered_costs
WHERE order_status = 'completed'
GROUP BY period
