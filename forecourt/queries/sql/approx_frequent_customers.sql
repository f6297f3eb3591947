-- The exact counts. The sketch gives the same while it has a counter for every customer.
SELECT customer_id, count(*) AS estimated_orders, sum(count(*)) OVER ()::BIGINT AS total_orders
FROM stg_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY 200 * estimated_orders >= total_orders
