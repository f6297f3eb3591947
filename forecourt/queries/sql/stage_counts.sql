-- Each entity's rows at each stage.
-- uses: clean_orders, costed_orders
SELECT *
FROM (
    VALUES
        ('customers', (SELECT count(*) FROM stg_customers), (SELECT count(*) FROM clean_customers),
            (SELECT count(*) FROM production_customers),
            (SELECT count(*) FROM production_customers)),
        ('fuel', (SELECT count(*) FROM stg_fuel), (SELECT count(*) FROM clean_fuel),
            (SELECT count(*) FROM production_fuel), (SELECT count(*) FROM production_fuel)),
        ('trailers', (SELECT count(*) FROM stg_trailers), (SELECT count(*) FROM clean_trailers),
            (SELECT count(*) FROM promote_trailers),
            (SELECT count(registry_number) FROM promote_trailers)),
        ('products', (SELECT count(*) FROM stg_products), (SELECT count(*) FROM clean_products),
            (SELECT count(*) FROM production_products), (SELECT count(*) FROM production_products)),
        ('orders', (SELECT count(*) FROM stg_orders), (SELECT count(*) FROM clean_orders),
            (SELECT count(*) FROM promote_orders), (SELECT count(*) FROM costed_orders))
) AS counts(entity, staged, cleaned, production, star)
