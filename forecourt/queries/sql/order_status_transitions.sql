WITH milestones AS (
    SELECT
        order_id,
        order_status,
        list_position(['placed', 'paid', 'in_progress', 'completed', 'canceled'], order_status)
            AS place,
        min(received_at) AS reached_at
    FROM stg_orders
    WHERE order_id IS NOT NULL AND place > 0
    GROUP BY ALL
), steps AS (
    SELECT
        lag(order_status) OVER life AS from_status,
        order_status AS to_status,
        date_sub('second', lag(reached_at) OVER life, reached_at) AS waited
    FROM milestones
    WINDOW life AS (PARTITION BY order_id ORDER BY reached_at, place)
)
SELECT
    from_status,
    to_status,
    count(*) AS order_count,
    (((sum(waited) + 18 * count(*)) // (36 * count(*)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS mean_hours
FROM steps
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
