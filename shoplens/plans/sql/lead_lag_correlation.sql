-- correlation of daily sessions with delivered revenue at lags -30..30
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id FROM shop_orders
           WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'),
l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT o.order_date, o.customer_id, l.*, l.quantity * l.unit_price AS g, l.quantity * p.cogs AS c, p.category, p.segment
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
t AS (SELECT date, CAST(sum(sessions) AS DOUBLE) AS x FROM web_traffic GROUP BY 1),
lags AS (SELECT CAST(unnest(range(-30, 31)) AS INTEGER) AS lag),
p AS (SELECT lags.lag, t.x, b.revenue AS y FROM lags CROSS JOIN base b JOIN t ON t.date = b.date + lags.lag
      WHERE b.revenue > 0 AND t.x > 0),
g AS (SELECT lag, count(*) AS n, corr(x, y) AS r, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM p GROUP BY 1),
a AS (SELECT lags.lag, coalesce(g.n, 0) AS n_pairs, CASE WHEN g.n >= 2 AND g.sx > 0 AND g.sy > 0 THEN g.r END AS r
      FROM lags LEFT JOIN g USING (lag)),
best AS (SELECT lag FROM a WHERE r IS NOT NULL ORDER BY r DESC, lag LIMIT 1)
SELECT a.lag, a.n_pairs, a.r, coalesce(a.lag = (SELECT lag FROM best), false) AS is_best FROM a
