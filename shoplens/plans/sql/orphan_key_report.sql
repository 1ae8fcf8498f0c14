-- distinct orphan foreign-key values and rows carrying them, per relation
WITH rel AS (
    SELECT 'shop_orders.customer_id' AS child, 'customers.customer_id' AS parent, c.customer_id::VARCHAR AS k,
           EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id) AS found FROM shop_orders c
    UNION ALL SELECT 'shop_orders.zip', 'zip_areas.zip', c.zip::VARCHAR,
           EXISTS (SELECT 1 FROM zip_areas p WHERE p.zip = c.zip) FROM shop_orders c
    UNION ALL SELECT 'order_lines.order_id', 'shop_orders.order_id', c.order_id::VARCHAR,
           EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) FROM order_lines c
    UNION ALL SELECT 'order_lines.product_id', 'products.product_id', c.product_id::VARCHAR,
           EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) FROM order_lines c
    UNION ALL SELECT 'order_lines.promo_id', 'promotions.promo_id', c.promo_id,
           EXISTS (SELECT 1 FROM promotions p WHERE p.promo_id = c.promo_id) FROM order_lines c
    UNION ALL SELECT 'payments.order_id', 'shop_orders.order_id', c.order_id::VARCHAR,
           EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) FROM payments c
    UNION ALL SELECT 'shipments.order_id', 'shop_orders.order_id', c.order_id::VARCHAR,
           EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) FROM shipments c
    UNION ALL SELECT 'order_returns.order_id', 'shop_orders.order_id', c.order_id::VARCHAR,
           EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) FROM order_returns c
    UNION ALL SELECT 'reviews.order_id', 'shop_orders.order_id', c.order_id::VARCHAR,
           EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) FROM reviews c
    UNION ALL SELECT 'reviews.customer_id', 'customers.customer_id', c.customer_id::VARCHAR,
           EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id) FROM reviews c),
names AS (SELECT DISTINCT child, parent FROM rel)
SELECT n.child, n.parent,
       count(DISTINCT r.k) AS orphan_keys, count(r.k) AS orphan_rows
FROM names n LEFT JOIN rel r ON r.child = n.child AND r.parent = n.parent AND r.k IS NOT NULL AND NOT r.found
GROUP BY n.child, n.parent
