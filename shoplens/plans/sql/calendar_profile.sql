-- mean daily revenue by weekday, day of month and week of month
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id FROM shop_orders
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
k AS (SELECT 'weekday' AS dimension, CAST(isodow(date) - 1 AS INTEGER) AS value, revenue FROM base
      UNION ALL SELECT 'day_of_month', CAST(day(date) AS INTEGER), revenue FROM base
      UNION ALL SELECT 'week_of_month', CAST((day(date) - 1) // 7 + 1 AS INTEGER), revenue FROM base),
g AS (SELECT dimension, value, count(*) AS n_days, avg(revenue) AS mean_revenue FROM k GROUP BY 1, 2),
e AS (SELECT dimension, max(mean_revenue) AS bm, min(mean_revenue) AS wm FROM g GROUP BY 1),
r AS (SELECT g.*, row_number() OVER (PARTITION BY dimension ORDER BY mean_revenue DESC, value) AS rb,
             row_number() OVER (PARTITION BY dimension ORDER BY mean_revenue ASC, value) AS rw FROM g)
SELECT r.dimension, r.value, r.n_days, r.mean_revenue, r.rb = 1 AS is_best, r.rw = 1 AS is_worst, e.bm / nullif(e.wm, 0) AS best_worst_ratio
FROM r JOIN e USING (dimension)
