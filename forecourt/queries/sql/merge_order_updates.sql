SELECT
    * EXCLUDE (source_file),
    CASE
        WHEN min(received_at) OVER versions >= TIMESTAMP '2025-06-01' THEN 'inserted'
        WHEN max(received_at) OVER versions >= TIMESTAMP '2025-06-01' THEN 'updated'
        ELSE 'untouched'
    END AS merge_action
FROM stg_orders
WHERE order_id IS NOT NULL
WINDOW versions AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    versions
    ORDER BY
        received_at DESC,
        order_status DESC NULLS LAST,
        order_date DESC NULLS LAST,
        customer_id DESC NULLS LAST,
        trailer_id DESC NULLS LAST,
        product_id DESC NULLS LAST,
        fuel_id DESC NULLS LAST
) = 1
