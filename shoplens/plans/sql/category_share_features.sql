-- daily share of each category and segment in delivered revenue, with its lagged 7-day mean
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
dt AS (SELECT order_date AS date, sum(g) AS day_g FROM x GROUP BY 1),
v AS (SELECT 'category' AS dim, category AS value, order_date AS date, g FROM x UNION ALL SELECT 'segment', segment, order_date, g FROM x),
vals AS (SELECT DISTINCT dim, value FROM v),
per AS (SELECT dim, value, date, sum(g) AS g FROM v GROUP BY ALL),
grid AS (SELECT b.date, vals.dim, vals.value FROM base b CROSS JOIN vals),
sh AS (SELECT grid.date, 'share_' || grid.dim || '_' || replace(lower(grid.value), ' ', '_') AS feature,
              CASE WHEN dt.day_g > 0 THEN coalesce(per.g, 0) / dt.day_g END AS share
       FROM grid LEFT JOIN per USING (dim, value, date) LEFT JOIN dt USING (date))
SELECT date, feature, share, avg(share) OVER (PARTITION BY feature ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS share_lag7_mean
FROM sh
