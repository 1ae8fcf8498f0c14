-- every column of every raw table with its position and Spark type name
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('zip_areas', 'promotions', 'products', 'customers', 'shop_orders', 'order_lines', 'payments', 'shipments', 'order_returns', 'reviews', 'inventory', 'web_traffic')
