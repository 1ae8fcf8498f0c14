-- pairwise Pearson correlations of the daily base measures, constant columns omitted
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
p AS (SELECT 'revenue' AS col_a, 'revenue' AS col_b, revenue::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'cogs' AS col_b, revenue::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'profit' AS col_b, revenue::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'units' AS col_b, revenue::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'n_orders' AS col_b, revenue::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'n_customers' AS col_b, revenue::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'discount_sum' AS col_b, revenue::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'discount_mean' AS col_b, revenue::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'promo_rate' AS col_b, revenue::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'aov' AS col_b, revenue::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'items_per_order' AS col_b, revenue::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'revenue' AS col_a, 'margin_pct' AS col_b, revenue::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'revenue' AS col_b, cogs::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'cogs' AS col_b, cogs::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'profit' AS col_b, cogs::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'units' AS col_b, cogs::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'n_orders' AS col_b, cogs::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'n_customers' AS col_b, cogs::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'discount_sum' AS col_b, cogs::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'discount_mean' AS col_b, cogs::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'promo_rate' AS col_b, cogs::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'aov' AS col_b, cogs::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'items_per_order' AS col_b, cogs::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'cogs' AS col_a, 'margin_pct' AS col_b, cogs::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'revenue' AS col_b, profit::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'cogs' AS col_b, profit::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'profit' AS col_b, profit::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'units' AS col_b, profit::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'n_orders' AS col_b, profit::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'n_customers' AS col_b, profit::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'discount_sum' AS col_b, profit::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'discount_mean' AS col_b, profit::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'promo_rate' AS col_b, profit::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'aov' AS col_b, profit::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'items_per_order' AS col_b, profit::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'profit' AS col_a, 'margin_pct' AS col_b, profit::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'revenue' AS col_b, units::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'cogs' AS col_b, units::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'profit' AS col_b, units::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'units' AS col_b, units::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'n_orders' AS col_b, units::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'n_customers' AS col_b, units::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'discount_sum' AS col_b, units::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'discount_mean' AS col_b, units::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'promo_rate' AS col_b, units::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'aov' AS col_b, units::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'items_per_order' AS col_b, units::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'units' AS col_a, 'margin_pct' AS col_b, units::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'revenue' AS col_b, n_orders::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'cogs' AS col_b, n_orders::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'profit' AS col_b, n_orders::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'units' AS col_b, n_orders::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'n_orders' AS col_b, n_orders::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'n_customers' AS col_b, n_orders::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'discount_sum' AS col_b, n_orders::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'discount_mean' AS col_b, n_orders::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'promo_rate' AS col_b, n_orders::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'aov' AS col_b, n_orders::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'items_per_order' AS col_b, n_orders::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'n_orders' AS col_a, 'margin_pct' AS col_b, n_orders::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'revenue' AS col_b, n_customers::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'cogs' AS col_b, n_customers::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'profit' AS col_b, n_customers::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'units' AS col_b, n_customers::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'n_orders' AS col_b, n_customers::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'n_customers' AS col_b, n_customers::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'discount_sum' AS col_b, n_customers::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'discount_mean' AS col_b, n_customers::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'promo_rate' AS col_b, n_customers::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'aov' AS col_b, n_customers::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'items_per_order' AS col_b, n_customers::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'n_customers' AS col_a, 'margin_pct' AS col_b, n_customers::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'revenue' AS col_b, discount_sum::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'cogs' AS col_b, discount_sum::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'profit' AS col_b, discount_sum::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'units' AS col_b, discount_sum::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'n_orders' AS col_b, discount_sum::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'n_customers' AS col_b, discount_sum::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'discount_sum' AS col_b, discount_sum::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'discount_mean' AS col_b, discount_sum::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'promo_rate' AS col_b, discount_sum::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'aov' AS col_b, discount_sum::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'items_per_order' AS col_b, discount_sum::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_sum' AS col_a, 'margin_pct' AS col_b, discount_sum::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'revenue' AS col_b, discount_mean::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'cogs' AS col_b, discount_mean::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'profit' AS col_b, discount_mean::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'units' AS col_b, discount_mean::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'n_orders' AS col_b, discount_mean::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'n_customers' AS col_b, discount_mean::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'discount_sum' AS col_b, discount_mean::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'discount_mean' AS col_b, discount_mean::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'promo_rate' AS col_b, discount_mean::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'aov' AS col_b, discount_mean::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'items_per_order' AS col_b, discount_mean::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'discount_mean' AS col_a, 'margin_pct' AS col_b, discount_mean::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'revenue' AS col_b, promo_rate::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'cogs' AS col_b, promo_rate::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'profit' AS col_b, promo_rate::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'units' AS col_b, promo_rate::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'n_orders' AS col_b, promo_rate::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'n_customers' AS col_b, promo_rate::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'discount_sum' AS col_b, promo_rate::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'discount_mean' AS col_b, promo_rate::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'promo_rate' AS col_b, promo_rate::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'aov' AS col_b, promo_rate::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'items_per_order' AS col_b, promo_rate::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'promo_rate' AS col_a, 'margin_pct' AS col_b, promo_rate::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'revenue' AS col_b, aov::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'cogs' AS col_b, aov::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'profit' AS col_b, aov::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'units' AS col_b, aov::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'n_orders' AS col_b, aov::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'n_customers' AS col_b, aov::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'discount_sum' AS col_b, aov::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'discount_mean' AS col_b, aov::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'promo_rate' AS col_b, aov::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'aov' AS col_b, aov::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'items_per_order' AS col_b, aov::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'aov' AS col_a, 'margin_pct' AS col_b, aov::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'revenue' AS col_b, items_per_order::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'cogs' AS col_b, items_per_order::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'profit' AS col_b, items_per_order::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'units' AS col_b, items_per_order::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'n_orders' AS col_b, items_per_order::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'n_customers' AS col_b, items_per_order::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'discount_sum' AS col_b, items_per_order::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'discount_mean' AS col_b, items_per_order::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'promo_rate' AS col_b, items_per_order::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'aov' AS col_b, items_per_order::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'items_per_order' AS col_b, items_per_order::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'items_per_order' AS col_a, 'margin_pct' AS col_b, items_per_order::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'revenue' AS col_b, margin_pct::DOUBLE AS xa, revenue::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'cogs' AS col_b, margin_pct::DOUBLE AS xa, cogs::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'profit' AS col_b, margin_pct::DOUBLE AS xa, profit::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'units' AS col_b, margin_pct::DOUBLE AS xa, units::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'n_orders' AS col_b, margin_pct::DOUBLE AS xa, n_orders::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'n_customers' AS col_b, margin_pct::DOUBLE AS xa, n_customers::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'discount_sum' AS col_b, margin_pct::DOUBLE AS xa, discount_sum::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'discount_mean' AS col_b, margin_pct::DOUBLE AS xa, discount_mean::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'promo_rate' AS col_b, margin_pct::DOUBLE AS xa, promo_rate::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'aov' AS col_b, margin_pct::DOUBLE AS xa, aov::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'items_per_order' AS col_b, margin_pct::DOUBLE AS xa, items_per_order::DOUBLE AS xb FROM base UNION ALL SELECT 'margin_pct' AS col_a, 'margin_pct' AS col_b, margin_pct::DOUBLE AS xa, margin_pct::DOUBLE AS xb FROM base),
g AS (SELECT col_a, col_b, corr(xa, xb) AS r0, stddev_pop(xa) AS sa, stddev_pop(xb) AS sb FROM p GROUP BY 1, 2)
SELECT col_a, col_b, CASE WHEN col_a = col_b THEN 1.0 ELSE r0 END AS r FROM g WHERE sa > 0 AND sb > 0
