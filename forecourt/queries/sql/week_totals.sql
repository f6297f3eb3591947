-- Active days, orders and revenue in hundredths per week of the month, each with its share.
-- uses: completed_orders
SELECT
    *,
    sum(value) OVER (PARTITION BY month, measure) AS whole,
    (sign(value * whole) * ((abs(value) * 20000 + abs(whole)) // nullif(2 * abs(whole), 0))::BIGINT
        * 0.01)::DECIMAL(18, 2) AS percentage_of_month
FROM (
    SELECT
        month,
        ['Week 1', 'Week 2', 'Week 3', 'Week 4+'][least((day(order_date) + 6) // 7, 4)]
            AS week_period,
        count(DISTINCT order_date)::HUGEINT AS days,
        count(order_id)::HUGEINT AS orders,
        (sum(total_cost) * 100)::HUGEINT AS hundredths
    FROM completed_orders
    GROUP BY ALL
) UNPIVOT (value FOR measure IN (days, orders, hundredths))
