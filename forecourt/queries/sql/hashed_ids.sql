-- XXH64 with seed 42 of every parent id, spelled out from the algorithm's specification.
WITH ids AS (
    SELECT
        id,
        18446744073709551616::UHUGEINT AS word,
        11400714785074694791::UHUGEINT AS prime_1,
        14029467366897019727::UHUGEINT AS prime_2,
        1609587929392839161::UHUGEINT AS prime_3,
        9650029242287828579::UHUGEINT AS prime_4,
        2870177450012600261::UHUGEINT AS prime_5,
        word - 1 AS mask,
        ((id + word::HUGEINT)::UHUGEINT & mask) * prime_2 & mask AS h
    FROM (
        SELECT customer_id AS id FROM stg_customers
        UNION SELECT fuel_id FROM stg_fuel
        UNION SELECT trailer_id FROM stg_trailers
        UNION SELECT product_id FROM stg_products
    )
), seeded AS (
    SELECT * REPLACE (xor(prime_5 + 42 + 8, (((h << 31) + (h >> 33)) & mask) * prime_1 & mask) AS h)
    FROM ids
), consumed AS (
    SELECT * REPLACE (((((h << 27) + (h >> 37)) & mask) * prime_1 + prime_4) & mask AS h)
    FROM seeded
), mixed_once AS (
    SELECT * REPLACE (xor(h, h >> 33) * prime_2 & mask AS h) FROM consumed
), mixed_twice AS (
    SELECT * REPLACE (xor(h, h >> 29) * prime_3 & mask AS h) FROM mixed_once
)
SELECT id, (xor(h, h >> 32)::HUGEINT - (h >> 63)::HUGEINT * word::HUGEINT)::BIGINT AS key
FROM mixed_twice
