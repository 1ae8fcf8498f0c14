-- rows and declared columns per raw table, with a total
WITH t AS (
    SELECT 'zip_areas' AS table_name, (SELECT count(*) FROM zip_areas) AS n_rows, 4 AS n_columns
    UNION ALL SELECT 'promotions', (SELECT count(*) FROM promotions), 10
    UNION ALL SELECT 'products', (SELECT count(*) FROM products), 8
    UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), 6
    UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), 9
    UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), 9
    UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), 4
    UNION ALL SELECT 'shipments', (SELECT count(*) FROM shipments), 4
    UNION ALL SELECT 'order_returns', (SELECT count(*) FROM order_returns), 7
    UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), 7
    UNION ALL SELECT 'inventory', (SELECT count(*) FROM inventory), 15
    UNION ALL SELECT 'web_traffic', (SELECT count(*) FROM web_traffic), 7)
SELECT table_name, n_rows, CAST(n_columns AS INTEGER) AS n_columns FROM t
UNION ALL SELECT 'TOTAL', CAST(sum(n_rows) AS BIGINT), CAST(sum(n_columns) AS INTEGER) FROM t
