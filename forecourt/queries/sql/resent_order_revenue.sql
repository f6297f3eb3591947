-- uses: completed_orders, merge_order_updates
SELECT
    month,
    sum(copies)::BIGINT AS reported_orders,
    sum(copies * total_cost)::DECIMAL(28, 2) AS reported_revenue,
    sum(settled)::BIGINT AS settled_orders,
    sum(settled * total_cost)::DECIMAL(28, 2) AS settled_revenue,
    (reported_revenue - settled_revenue)::DECIMAL(28, 2) AS overstated_revenue
FROM (
    SELECT
        month,
        total_cost,
        copies,
        if(o.order_id IS NULL, copies, (latest.order_id IS NOT NULL)::BIGINT) AS settled
    FROM (SELECT *, count(*) AS copies FROM (
        SELECT * EXCLUDE (source_file) FROM completed_orders
    ) GROUP BY ALL) o
    LEFT JOIN merge_order_updates latest
        ON latest.order_id = o.order_id
        AND latest.received_at = o.received_at
        AND latest.order_status = o.order_status
        AND latest.order_date = o.order_date
        AND latest.customer_id = o.customer_id
        AND latest.fuel_id = o.fuel_id
        AND latest.trailer_id IS NOT DISTINCT FROM o.trailer_id
        AND latest.product_id IS NOT DISTINCT FROM o.product_id
)
GROUP BY month
