-- uses: production_fuel, hashed_ids
SELECT key AS fuel_key, fuel_id, fuel_type, (fuel_price * 0.01)::DECIMAL(18, 2) AS price_per_liter
FROM production_fuel
JOIN hashed_ids ON id = fuel_id
