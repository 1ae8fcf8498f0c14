-- raw orders whose status contradicts payments, returns or shipments
WITH o AS (SELECT DISTINCT order_id, order_status FROM shop_orders),
f AS (SELECT o.*,
             EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id) AS paid,
             EXISTS (SELECT 1 FROM order_returns r WHERE r.order_id = o.order_id) AS ret,
             EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id) AS ship FROM o),
a AS (
    SELECT 'paid_cancelled_no_return' AS anomaly, count(DISTINCT order_id) FILTER (WHERE order_status = 'cancelled' AND paid AND NOT ret) AS n FROM f
    UNION ALL SELECT 'returned_no_return', count(DISTINCT order_id) FILTER (WHERE order_status = 'returned' AND NOT ret) FROM f
    UNION ALL SELECT 'shipped_or_delivered_no_shipment',
                     count(DISTINCT order_id) FILTER (WHERE order_status IN ('shipped', 'delivered') AND NOT ship) FROM f)
SELECT anomaly, n AS n_orders, 100.0 * n / (SELECT count(DISTINCT order_id) FROM shop_orders) AS pct_of_orders FROM a
