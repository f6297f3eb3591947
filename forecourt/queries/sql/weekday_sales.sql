-- uses: completed_orders
SELECT
    year(day)::INTEGER AS year,
    (isodow(day) - 1)::INTEGER AS day_of_week,
    dayname(day) AS day_name,
    isodow(day) >= 6 AS is_weekend,
    count(DISTINCT day) AS calendar_days,
    count(order_date) AS order_count,
    coalesce(sum(total_cost), 0)::DECIMAL(28, 2) AS revenue,
    (sign(revenue) * (((abs(revenue) * 200)::BIGINT + calendar_days) // (2 * calendar_days))
        * 0.01)::DECIMAL(18, 2) AS revenue_per_day
FROM generate_series(DATE '2022-07-30', DATE '2025-07-30', INTERVAL 1 DAY) AS calendar(day)
LEFT JOIN completed_orders ON order_date = day
GROUP BY year, day_of_week, day_name, is_weekend
