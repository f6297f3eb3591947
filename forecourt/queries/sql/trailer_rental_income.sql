-- uses: promote_trailers, completed_orders
SELECT
    t.trailer_id,
    trailer_status,
    count(o.trailer_id) AS rental_count,
    coalesce(sum(trailer_cost), 0)::DECIMAL(28, 2) AS rental_income,
    max(order_date) AS last_rental_date,
    (DATE '2025-07-30' - max(order_date))::INTEGER AS idle_days
FROM promote_trailers t
LEFT JOIN completed_orders o ON o.trailer_id = t.trailer_id AND order_date <= DATE '2025-07-30'
GROUP BY t.trailer_id, trailer_status
