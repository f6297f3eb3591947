-- uses: delivered_lines
SELECT
    period,
    try_cast(texts[1] AS BIGINT) AS customer_id,
    texts[2] AS first_name,
    texts[3] AS last_name,
    texts[4] AS customer_status,
    source_file
FROM delivered_lines
WHERE entity = 'customers' AND bad_fields = 0
