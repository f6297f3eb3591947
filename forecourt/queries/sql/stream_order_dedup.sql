SELECT DISTINCT * EXCLUDE (source_file, received_at) FROM stg_orders
