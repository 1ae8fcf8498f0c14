-- rows identical in every column to another row, per raw table
WITH t AS (
    SELECT 'zip_areas' AS table_name, (SELECT count(*) FROM zip_areas) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_areas)) AS d
    UNION ALL SELECT 'promotions', (SELECT count(*) FROM promotions), (SELECT count(*) FROM (SELECT DISTINCT * FROM promotions))
    UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
    UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM customers))
    UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
    UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
    UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM payments))
    UNION ALL SELECT 'shipments', (SELECT count(*) FROM shipments), (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments))
    UNION ALL SELECT 'order_returns', (SELECT count(*) FROM order_returns), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_returns))
    UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
    UNION ALL SELECT 'inventory', (SELECT count(*) FROM inventory), (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory))
    UNION ALL SELECT 'web_traffic', (SELECT count(*) FROM web_traffic), (SELECT count(*) FROM (SELECT DISTINCT * FROM web_traffic)))
SELECT table_name, n_rows, n_rows - d AS dup_rows, 100.0 * (n_rows - d) / n_rows AS dup_pct FROM t
