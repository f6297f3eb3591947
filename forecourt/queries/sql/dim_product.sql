-- uses: categorised_products, hashed_ids
SELECT
    key AS product_key, product_id, product_type, (price * 0.01)::DECIMAL(18, 2) AS price, category
FROM categorised_products
JOIN hashed_ids ON id = product_id
