-- uses: week_totals
SELECT month, week_period, value::BIGINT AS weekly_orders, percentage_of_month
FROM week_totals
WHERE measure = 'days'
