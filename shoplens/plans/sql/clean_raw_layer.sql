-- rows affected by each cleaning rule
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
led AS (SELECT o.order_date, sum(l.quantity * l.unit_price) AS revenue, coalesce(sum(l.quantity * p.cogs), 0) AS cogs
        FROM l JOIN o USING (order_id) LEFT JOIN products p USING (product_id) GROUP BY 1),
f AS (SELECT customer_id, min(order_date) AS first_order FROM shop_orders GROUP BY 1)
SELECT 'unrefunded' AS rule, (SELECT count(*) FROM o WHERE order_status = 'cancelled'
        AND order_id IN (SELECT order_id FROM payments) AND order_id NOT IN (SELECT order_id FROM order_returns)) AS rows_affected
UNION ALL SELECT 'missing_return', (SELECT count(*) FROM o WHERE order_status = 'returned' AND order_id NOT IN (SELECT order_id FROM order_returns))
UNION ALL SELECT 'ghost_shipment', (SELECT count(*) FROM o WHERE order_status IN ('shipped', 'delivered', 'returned')
        AND order_id NOT IN (SELECT order_id FROM shipments))
UNION ALL SELECT 'loss_day', (SELECT count(*) FROM led WHERE revenue < cogs)
UNION ALL SELECT 'dual_flag', (SELECT count(*) FROM inventory WHERE stockout_flag = 1 AND overstock_flag = 1)
UNION ALL SELECT 'signup_repaired', (SELECT count(*) FROM customers c JOIN f USING (customer_id) WHERE c.signup_date > f.first_order)
UNION ALL SELECT 'cart_merged', (SELECT count(*) FROM l) - (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM l))
UNION ALL SELECT 'category_filled', (SELECT count(*) FROM promotions WHERE applicable_category IS NULL)
