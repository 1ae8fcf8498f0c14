-- ledger days at or above the 99th percentile of daily revenue
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue FROM l JOIN o USING (order_id) GROUP BY 1),
t AS (SELECT quantile_cont(revenue, 0.99) AS threshold FROM d)
SELECT date, revenue, threshold FROM d, t WHERE revenue >= threshold
