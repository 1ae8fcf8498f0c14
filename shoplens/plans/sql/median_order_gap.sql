-- median days between a customer's consecutive orders
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders),
g AS (SELECT order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap FROM o)
SELECT count(gap) AS n_gaps, quantile_cont(gap, 0.5) AS median_gap FROM g WHERE gap IS NOT NULL
