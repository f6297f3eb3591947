-- The loaded rows of the four parent files of every period, in one shape.
-- uses: delivered_lines
SELECT
    period,
    entity,
    try_cast(texts[1] AS BIGINT) AS id,
    [try_cast(text AS INTEGER) FOR text IN texts] AS numbers,
    [try_cast(text AS DATE) FOR text IN texts] AS days,
    CASE entity
        WHEN 'customers' THEN texts[2] || texts[3] IS NOT NULL
        WHEN 'fuel' THEN texts[2] || texts[3] || texts[4] IS NOT NULL
        WHEN 'trailers' THEN texts[3] IS NOT NULL
            AND (texts[3] NOT IN ('rented', 'reserved') OR coalesce(days[4] <= days[5], false))
        WHEN 'products' THEN coalesce(numbers[3], 0) >= 0 AND coalesce(numbers[4], 1) > 0
    END AS is_clean,
    entity <> 'trailers' OR texts[2] IS NULL
        OR regexp_full_match(texts[2], '[0-9]+') AND numbers[2] IS NOT NULL AS converts,
    CASE entity
        WHEN 'customers' THEN texts[2:]
        WHEN 'trailers' THEN [numbers[2]::VARCHAR, texts[3], days[4]::VARCHAR, days[5]::VARCHAR]
        ELSE [texts[2], numbers[3]::VARCHAR, numbers[4]::VARCHAR]
    END AS content
FROM delivered_lines
WHERE entity <> 'orders' AND bad_fields = 0
