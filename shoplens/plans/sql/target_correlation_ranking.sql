-- measures ranked by the strength of their correlation with daily revenue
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
c AS (SELECT 'cogs' AS feature, corr(revenue, cogs) AS r, stddev_pop(cogs::DOUBLE) AS sd FROM base UNION ALL SELECT 'profit' AS feature, corr(revenue, profit) AS r, stddev_pop(profit::DOUBLE) AS sd FROM base UNION ALL SELECT 'units' AS feature, corr(revenue, units) AS r, stddev_pop(units::DOUBLE) AS sd FROM base UNION ALL SELECT 'n_orders' AS feature, corr(revenue, n_orders) AS r, stddev_pop(n_orders::DOUBLE) AS sd FROM base UNION ALL SELECT 'n_customers' AS feature, corr(revenue, n_customers) AS r, stddev_pop(n_customers::DOUBLE) AS sd FROM base UNION ALL SELECT 'discount_sum' AS feature, corr(revenue, discount_sum) AS r, stddev_pop(discount_sum::DOUBLE) AS sd FROM base UNION ALL SELECT 'discount_mean' AS feature, corr(revenue, discount_mean) AS r, stddev_pop(discount_mean::DOUBLE) AS sd FROM base UNION ALL SELECT 'promo_rate' AS feature, corr(revenue, promo_rate) AS r, stddev_pop(promo_rate::DOUBLE) AS sd FROM base UNION ALL SELECT 'aov' AS feature, corr(revenue, aov) AS r, stddev_pop(aov::DOUBLE) AS sd FROM base UNION ALL SELECT 'items_per_order' AS feature, corr(revenue, items_per_order) AS r, stddev_pop(items_per_order::DOUBLE) AS sd FROM base UNION ALL SELECT 'margin_pct' AS feature, corr(revenue, margin_pct) AS r, stddev_pop(margin_pct::DOUBLE) AS sd FROM base)
SELECT feature, r, abs(r) AS abs_r, CAST(row_number() OVER (ORDER BY abs(r) DESC, feature) AS INTEGER) AS rank,
       CASE WHEN abs(r) > 0.7 THEN 'Strong' WHEN abs(r) > 0.4 THEN 'Moderate' ELSE 'Weak' END AS strength
FROM c WHERE sd > 0
