-- records dated before the event they depend on
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders),
pairs AS (
    SELECT 'order_before_signup' AS check_name, o.order_date < c.signup_date AS bad
    FROM o JOIN customers c USING (customer_id) WHERE c.signup_date IS NOT NULL AND o.order_date IS NOT NULL
    UNION ALL SELECT 'ship_before_order', s.ship_date < o.order_date FROM shipments s JOIN o USING (order_id)
    WHERE s.ship_date IS NOT NULL AND o.order_date IS NOT NULL
    UNION ALL SELECT 'delivery_before_ship', delivery_date < ship_date FROM shipments
    WHERE delivery_date IS NOT NULL AND ship_date IS NOT NULL
    UNION ALL SELECT 'return_before_order', r.return_date < o.order_date FROM order_returns r JOIN o USING (order_id)
    WHERE r.return_date IS NOT NULL AND o.order_date IS NOT NULL
    UNION ALL SELECT 'review_before_order', v.review_date < o.order_date FROM reviews v JOIN o USING (order_id)
    WHERE v.review_date IS NOT NULL AND o.order_date IS NOT NULL)
SELECT check_name, count(*) AS n_checked, count(*) FILTER (WHERE bad) AS n_violations,
       100.0 * count(*) FILTER (WHERE bad) / nullif(count(*), 0) AS violation_pct
FROM pairs GROUP BY check_name
