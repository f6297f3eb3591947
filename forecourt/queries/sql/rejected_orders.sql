-- uses: checked_orders
SELECT
    * EXCLUDE (source_file, received_at, fails_cleaning, fails_promotion),
    CASE
        WHEN fails_cleaning IS NOT NULL THEN 'cleaning'
        WHEN fails_promotion IS NOT NULL THEN 'promotion'
        ELSE 'calendar'
    END AS stage,
    coalesce(fails_cleaning, fails_promotion, 'date') AS reason
FROM checked_orders
WHERE stage <> 'calendar'
   OR (order_date BETWEEN DATE '2022-07-30' AND DATE '2026-07-30') IS NOT TRUE
