-- uses: offered_days
SELECT * EXCLUDE (added_on) FROM offered_days QUALIFY added_on = max(added_on) OVER ()
