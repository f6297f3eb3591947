SELECT * FROM stg_fuel WHERE fuel_type IS NOT NULL AND amount IS NOT NULL AND fuel_price IS NOT NULL
