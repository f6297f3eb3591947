-- The five expected files and their business columns.
SELECT entity, entity || '.csv' AS file_name, string_split(names, ',') AS expected
FROM (
    VALUES
        ('customers', 'customer_id,first_name,last_name,customer_status'),
        ('fuel', 'fuel_id,fuel_type,amount,fuel_price,transaction_date'),
        ('trailers', 'trailer_id,registry_number,trailer_status,start_date,end_date'),
        ('products', 'product_id,product_type,quantity,price'),
        ('orders', 'order_id,order_status,order_date,customer_id,trailer_id,product_id,fuel_id')
) AS entities(entity, names)
