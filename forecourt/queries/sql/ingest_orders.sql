-- uses: delivered_lines
SELECT
    period,
    try_cast(texts[1] AS BIGINT) AS order_id,
    texts[2] AS order_status,
    try_cast(texts[3] AS DATE) AS order_date,
    try_cast(texts[4] AS BIGINT) AS customer_id,
    try_cast(texts[5] AS BIGINT) AS trailer_id,
    try_cast(texts[6] AS BIGINT) AS product_id,
    try_cast(texts[7] AS BIGINT) AS fuel_id,
    source_file
FROM delivered_lines
WHERE entity = 'orders' AND bad_fields = 0
