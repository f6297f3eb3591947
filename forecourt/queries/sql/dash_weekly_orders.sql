-- uses: top_weeks_orders
SELECT week_period, sum(weekly_orders)::BIGINT AS weekly_orders FROM top_weeks_orders GROUP BY ALL
