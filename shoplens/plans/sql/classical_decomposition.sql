-- multiplicative classical decomposition of monthly revenue, period 12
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
m0 AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(revenue) AS revenue FROM base GROUP BY 1),
ms AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m0),
m AS (SELECT ms.month, coalesce(m0.revenue, 0) AS revenue, row_number() OVER (ORDER BY ms.month) AS t, count(*) OVER () AS n
      FROM ms LEFT JOIN m0 USING (month)),
tr AS (SELECT *, CASE WHEN t > 6 AND t <= n - 6 THEN
          (sum(revenue) OVER (ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
           - 0.5 * lag(revenue, 6) OVER (ORDER BY month) - 0.5 * lead(revenue, 6) OVER (ORDER BY month)) / 12 END AS trend
       FROM m WHERE n >= 24),
raw AS (SELECT month(month) AS pos, avg(revenue / trend) AS ri FROM tr WHERE trend IS NOT NULL AND trend <> 0 GROUP BY 1),
idx AS (SELECT pos, ri / avg(ri) OVER () AS seasonal FROM raw)
SELECT tr.month, tr.revenue, tr.trend, idx.seasonal,
       CASE WHEN tr.trend IS NOT NULL AND tr.trend <> 0 THEN tr.revenue / (tr.trend * idx.seasonal) END AS residual
FROM tr LEFT JOIN idx ON idx.pos = month(tr.month)
