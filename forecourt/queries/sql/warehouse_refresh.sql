-- uses: backfill_archive, delivered_costs
WITH facts AS (
    SELECT *, date_trunc('month', order_date) AS month, least((day(order_date) - 1) // 7, 3) AS week
    FROM delivered_costs
    WHERE period = '2025_06' AND order_date BETWEEN DATE '2022-07-30' AND DATE '2026-07-30'
), done AS (
    SELECT * FROM facts WHERE order_status = 'completed'
), counts(layer, table_name, row_count) AS (
    SELECT
        unnest(['staging', 'cleaned', 'production', 'archive']),
        entity,
        unnest([staged_rows, cleaned_rows, archived_rows, archived_rows])
    FROM backfill_archive
    WHERE period = '2025_06'
    UNION ALL
    SELECT 'star', 'dim_' || rtrim(e.entity, 's'), count(id)
    FROM entity_files e
    LEFT JOIN archived_parents p
        ON p.entity = e.entity AND period = '2025_06'
        AND (p.entity <> 'trailers' OR content[1] NOTNULL)
    WHERE e.entity <> 'orders'
    GROUP BY e.entity
    UNION ALL SELECT 'star', 'dim_date', DATE '2026-07-30' - DATE '2022-07-30' + 1
    UNION ALL SELECT 'star', 'fct_orders', count(*) FROM facts
    UNION ALL
    SELECT 'extract', 'rolling_orders_sum', count(DISTINCT (customer_id, order_date)) FROM facts
    UNION ALL SELECT 'extract', 'top_fuel_revenue', count(DISTINCT fuel_type) FROM done
    UNION ALL SELECT 'extract', 'top_weeks_orders', count(DISTINCT (month, week)) FROM done
    UNION ALL SELECT 'extract', 'top_weeks_revenue', count(DISTINCT (month, week)) FROM done
    UNION ALL
    SELECT 'extract', 'top_spenders', count(*)
    FROM (FROM done QUALIFY rank() OVER (ORDER BY total_cost DESC) <= 5)
    UNION ALL
    SELECT 'extract', 'top_customers', count(*)
    FROM (
        SELECT customer_id
        FROM done
        WHERE order_date >= DATE '2025-01-30'
        GROUP BY customer_id
        QUALIFY dense_rank() OVER (ORDER BY count(order_id) DESC) <= 3
    )
)
SELECT
    *,
    if(table_name = 'fct_orders', (SELECT coalesce(sum(total_cost), 0) FROM facts), NULL)
        ::DECIMAL(28, 2) AS total_cost
FROM counts
