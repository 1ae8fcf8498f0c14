-- orders, mean and total paid value and share of orders per device
WITH o AS (SELECT DISTINCT order_id, device_type FROM shop_orders),
p AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY order_id),
g AS (SELECT device_type, count(*) AS n_orders, avg(p.paid) AS mean_paid, coalesce(sum(p.paid), 0) AS total_paid
      FROM o LEFT JOIN p USING (order_id) GROUP BY 1)
SELECT *, 100.0 * n_orders / sum(n_orders) OVER () AS order_share_pct FROM g
