-- histogram of days between a customer's consecutive orders with cumulative share
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders),
g AS (SELECT CAST(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) - order_date AS INTEGER) AS gap
      FROM o),
c AS (SELECT gap AS gap_days, count(*) AS n_gaps FROM g WHERE gap IS NOT NULL GROUP BY gap)
SELECT gap_days, n_gaps, 100.0 * sum(n_gaps) OVER (ORDER BY gap_days) / sum(n_gaps) OVER () AS cum_share_pct FROM c
