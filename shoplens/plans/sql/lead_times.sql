-- mean, median and maximum days: order to ship, ship to delivery, order to return
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
d AS (SELECT 'order_to_ship' AS measure, s.ship_date - o.order_date AS x FROM shipments s JOIN o USING (order_id)
      UNION ALL SELECT 'ship_to_delivery', delivery_date - ship_date FROM shipments
      UNION ALL SELECT 'order_to_return', r.return_date - o.order_date FROM order_returns r JOIN o USING (order_id))
SELECT measure, count(x) AS n, avg(x) AS mean_days, quantile_cont(x, 0.5) AS median_days, CAST(max(x) AS INTEGER) AS max_days
FROM d WHERE x IS NOT NULL GROUP BY measure
