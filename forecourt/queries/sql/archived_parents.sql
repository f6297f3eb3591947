-- Each period's production parents; content holds the production columns after the id.
-- uses: delivered_parents
SELECT period, entity, id, any_value(content) AS content
FROM delivered_parents
WHERE is_clean AND converts AND id IS NOT NULL
GROUP BY period, entity, id
HAVING count(DISTINCT delivered_parents.content) = 1
