-- per acquisition channel among buyers: count, mean orders, mean and total paid, share
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
p AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY order_id),
per AS (SELECT o.customer_id, count(*) AS n, coalesce(sum(p.paid), 0) AS paid FROM o LEFT JOIN p USING (order_id) GROUP BY 1),
g AS (SELECT c.acquisition_channel AS channel, count(*) AS n_buyers, avg(per.n) AS mean_orders, avg(per.paid) AS mean_paid,
             sum(per.paid) AS total_paid
      FROM per JOIN customers c USING (customer_id) WHERE c.acquisition_channel IS NOT NULL GROUP BY 1)
SELECT *, 100 * total_paid / sum(total_paid) OVER () AS share_pct FROM g
