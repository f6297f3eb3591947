-- uses: costed_orders
SELECT
    month,
    customer_status,
    count(*) FILTER (order_status = 'placed') AS placed,
    count(*) FILTER (order_status = 'paid') AS paid,
    count(*) FILTER (order_status = 'in_progress') AS in_progress,
    count(*) FILTER (order_status = 'completed') AS completed,
    count(*) FILTER (order_status = 'canceled') AS canceled,
    count(*) - placed - paid - in_progress - completed - canceled AS other_status,
    count(*) AS order_count,
    ((canceled * 20000 + order_count) // (2 * order_count) * 0.01)::DECIMAL(18, 2)
        AS canceled_percentage
FROM costed_orders
GROUP BY month, customer_status
