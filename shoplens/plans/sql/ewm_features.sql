-- exponentially weighted means of earlier daily revenue (spans 7 and 30) by exact recursion
WITH RECURSIVE o AS (SELECT DISTINCT order_id, order_date, customer_id FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT o.order_date, o.customer_id, l.*, l.quantity * l.unit_price AS g, l.quantity * p.cogs AS c
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id)),
d AS (SELECT order_date AS date, sum(g) AS revenue, sum(c) AS cogs, sum(g) - sum(c) AS profit,
             CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS n_orders,
             count(DISTINCT customer_id) AS n_customers, coalesce(sum(discount_amount), 0) AS discount_sum,
             avg(discount_amount) AS discount_mean, avg(CASE WHEN promo_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS promo_rate
      FROM x GROUP BY order_date),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
f AS (SELECT s.date, coalesce(d.revenue, 0) AS revenue, coalesce(d.cogs, 0) AS cogs, coalesce(d.profit, 0) AS profit,
             coalesce(d.units, 0) AS units, coalesce(d.n_orders, 0) AS n_orders, coalesce(d.n_customers, 0) AS n_customers,
             coalesce(d.discount_sum, 0) AS discount_sum,
             CASE WHEN d.date IS NULL THEN 0 ELSE d.discount_mean END AS discount_mean,
             coalesce(d.promo_rate, 0) AS promo_rate
      FROM s LEFT JOIN d USING (date)),
base AS (SELECT *, coalesce(revenue / nullif(n_orders, 0), 0) AS aov, coalesce(units / nullif(n_orders, 0), 0) AS items_per_order,
                coalesce(100 * profit / nullif(revenue, 0), 0) AS margin_pct FROM f),
r AS (SELECT row_number() OVER (ORDER BY date) AS rn, date, revenue FROM base),
e AS (SELECT rn, date, CAST(NULL AS DOUBLE) AS y7, CAST(NULL AS DOUBLE) AS y30, revenue AS x FROM r WHERE rn = 1
      UNION ALL
      SELECT r.rn, r.date,
             CASE WHEN e.rn = 1 THEN e.x ELSE (1 - 2.0 / 8) * e.y7 + (2.0 / 8) * e.x END,
             CASE WHEN e.rn = 1 THEN e.x ELSE (1 - 2.0 / 31) * e.y30 + (2.0 / 31) * e.x END,
             r.revenue
      FROM e JOIN r ON r.rn = e.rn + 1)
SELECT date, y7 AS revenue_ewm_7, y30 AS revenue_ewm_30 FROM e
