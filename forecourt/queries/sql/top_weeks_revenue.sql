-- uses: week_totals
SELECT
    month,
    week_period,
    (value::BIGINT * 0.01)::DECIMAL(28, 2) AS weekly_revenue,
    percentage_of_month
FROM week_totals
WHERE measure = 'hundredths'
