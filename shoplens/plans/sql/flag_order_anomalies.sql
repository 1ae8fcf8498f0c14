-- distinct orders with unrefunded-cancellation, missing-return and ghost-shipment flags
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT o.*,
       CASE WHEN o.order_status = 'cancelled'
             AND EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
             AND NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id) THEN 1 ELSE 0 END AS is_unrefunded,
       CASE WHEN o.order_status = 'returned'
             AND NOT EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id) THEN 1 ELSE 0 END AS missing_return_data,
       CASE WHEN o.order_status IN ('shipped', 'delivered', 'returned')
             AND NOT EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id) THEN 1 ELSE 0 END AS ghost_shipment
FROM o
