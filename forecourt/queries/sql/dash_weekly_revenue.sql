-- uses: top_weeks_revenue
SELECT week_period, sum(weekly_revenue)::DECIMAL(28, 2) AS weekly_revenue
FROM top_weeks_revenue
GROUP BY ALL
