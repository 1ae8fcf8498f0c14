-- frequency, share and rank of each value of the categorical columns
WITH o AS (SELECT DISTINCT * FROM shop_orders),
v AS (
    SELECT 'products' AS table_name, 'category' AS column_name, category AS value FROM products
    UNION ALL SELECT 'products', 'segment', segment FROM products
    UNION ALL SELECT 'products', 'size', size FROM products
    UNION ALL SELECT 'products', 'color', color FROM products
    UNION ALL SELECT 'customers', 'gender', gender FROM customers
    UNION ALL SELECT 'customers', 'age_group', age_group FROM customers
    UNION ALL SELECT 'customers', 'acquisition_channel', acquisition_channel FROM customers
    UNION ALL SELECT 'zip_areas', 'region', region FROM zip_areas
    UNION ALL SELECT 'zip_areas', 'city', city FROM zip_areas
    UNION ALL SELECT 'shop_orders', 'order_status', order_status FROM o
    UNION ALL SELECT 'shop_orders', 'payment_method', payment_method FROM o
    UNION ALL SELECT 'shop_orders', 'device_type', device_type FROM o
    UNION ALL SELECT 'shop_orders', 'order_source', order_source FROM o
    UNION ALL SELECT 'order_returns', 'return_reason', return_reason FROM order_returns),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, value, n,
       100.0 * n / sum(n) OVER (PARTITION BY table_name, column_name) AS share_pct,
       CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value ASC) AS INTEGER) AS rank
FROM c
