-- uses: offered_days
SELECT * FROM offered_days QUALIFY added_on = min(added_on) OVER (PARTITION BY full_date)
