-- uses: clean_products
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM clean_products WHERE product_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY product_id) = 1
