-- Each customer's label falls to the lowest one among their neighbours until none changes.
-- uses: costed_orders
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS neighbour
    FROM costed_orders a
    JOIN costed_orders b USING (fuel_id)
), labels(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM links
    UNION ALL
    SELECT neighbour, min(changed.group_id)
    FROM labels changed
    JOIN links USING (customer_id)
    JOIN recurring.labels known ON known.customer_id = neighbour
    WHERE changed.group_id < known.group_id
    GROUP BY neighbour
)
SELECT
    customer_id,
    group_id,
    count(*) OVER members AS group_size,
    sum(sum(total_cost)) OVER members::DECIMAL(28, 2) AS group_spend
FROM labels
JOIN costed_orders USING (customer_id)
GROUP BY customer_id, group_id
WINDOW members AS (PARTITION BY group_id)
