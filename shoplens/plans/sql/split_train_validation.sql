-- rows per table in the training and validation layers cut at 2021-12-31
WITH tr AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_date <= DATE '2021-12-31'),
va AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_date > DATE '2021-12-31')
SELECT 'shop_orders' AS table_name, 'train' AS layer, (SELECT count(*) FROM shop_orders WHERE order_date <= DATE '2021-12-31') AS n_rows
UNION ALL SELECT 'shop_orders', 'validation', (SELECT count(*) FROM shop_orders WHERE order_date > DATE '2021-12-31')
UNION ALL SELECT 'order_lines', 'train', (SELECT count(*) FROM order_lines WHERE order_id IN (SELECT order_id FROM tr))
UNION ALL SELECT 'order_lines', 'validation', (SELECT count(*) FROM order_lines WHERE order_id IN (SELECT order_id FROM va))
UNION ALL SELECT 'payments', 'train', (SELECT count(*) FROM payments WHERE order_id IN (SELECT order_id FROM tr))
UNION ALL SELECT 'payments', 'validation', (SELECT count(*) FROM payments WHERE order_id IN (SELECT order_id FROM va))
UNION ALL SELECT 'shipments', 'train', (SELECT count(*) FROM shipments WHERE order_id IN (SELECT order_id FROM tr))
UNION ALL SELECT 'shipments', 'validation', (SELECT count(*) FROM shipments WHERE order_id IN (SELECT order_id FROM va))
UNION ALL SELECT 'customers', 'train', (SELECT count(*) FROM customers WHERE customer_id IN (SELECT customer_id FROM tr))
UNION ALL SELECT 'customers', 'validation', (SELECT count(*) FROM customers WHERE customer_id IN (SELECT customer_id FROM va))
UNION ALL SELECT 'web_traffic', 'train', (SELECT count(*) FROM web_traffic WHERE date <= DATE '2021-12-31')
UNION ALL SELECT 'web_traffic', 'validation', (SELECT count(*) FROM web_traffic WHERE date > DATE '2021-12-31')
UNION ALL SELECT 'inventory', 'train', (SELECT count(*) FROM inventory WHERE snapshot_date <= DATE '2021-12-31')
UNION ALL SELECT 'inventory', 'validation', (SELECT count(*) FROM inventory WHERE snapshot_date > DATE '2021-12-31')
