-- uses: checked_orders
SELECT * EXCLUDE (fails_cleaning, fails_promotion) FROM checked_orders WHERE fails_cleaning IS NULL
