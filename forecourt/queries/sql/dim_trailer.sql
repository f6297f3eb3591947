-- uses: promote_trailers, hashed_ids
SELECT
    key AS trailer_key,
    trailer_id,
    registry_number::VARCHAR AS registry_number,
    trailer_status,
    trailer_status = 'available' AS is_available
FROM promote_trailers t
JOIN hashed_ids ON id = trailer_id AND t.registry_number IS NOT NULL
