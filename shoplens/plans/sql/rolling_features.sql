-- lagged window statistics of earlier days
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
                coalesce(100 * profit / nullif(revenue, 0), 0) AS margin_pct FROM f)
SELECT date,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS revenue_mean_3,
       stddev_samp(revenue) OVER (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS revenue_std_3,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS revenue_mean_7,
       stddev_samp(revenue) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS revenue_std_7,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS revenue_mean_14,
       stddev_samp(revenue) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS revenue_std_14,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS revenue_mean_30,
       stddev_samp(revenue) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS revenue_std_30,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS revenue_mean_60,
       stddev_samp(revenue) OVER (ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS revenue_std_60,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS revenue_mean_90,
       stddev_samp(revenue) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS revenue_std_90,
       avg(n_orders) OVER (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS n_orders_mean_3,
       stddev_samp(n_orders) OVER (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS n_orders_std_3,
       avg(n_orders) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS n_orders_mean_7,
       stddev_samp(n_orders) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS n_orders_std_7,
       avg(n_orders) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS n_orders_mean_14,
       stddev_samp(n_orders) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS n_orders_std_14,
       avg(n_orders) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS n_orders_mean_30,
       stddev_samp(n_orders) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS n_orders_std_30,
       avg(n_orders) OVER (ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS n_orders_mean_60,
       stddev_samp(n_orders) OVER (ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS n_orders_std_60,
       avg(n_orders) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS n_orders_mean_90,
       stddev_samp(n_orders) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS n_orders_std_90,
       avg(units) OVER (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS units_mean_3,
       stddev_samp(units) OVER (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS units_std_3,
       avg(units) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS units_mean_7,
       stddev_samp(units) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS units_std_7,
       avg(units) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS units_mean_14,
       stddev_samp(units) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS units_std_14,
       avg(units) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS units_mean_30,
       stddev_samp(units) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS units_std_30,
       avg(units) OVER (ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS units_mean_60,
       stddev_samp(units) OVER (ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS units_std_60,
       avg(units) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS units_mean_90,
       stddev_samp(units) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS units_std_90,
       min(revenue) OVER (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS revenue_min_3,
       max(revenue) OVER (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS revenue_max_3,
       min(revenue) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS revenue_min_7,
       max(revenue) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS revenue_max_7,
       min(revenue) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS revenue_min_14,
       max(revenue) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS revenue_max_14,
       min(revenue) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS revenue_min_30,
       max(revenue) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS revenue_max_30,
       min(revenue) OVER (ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS revenue_min_60,
       max(revenue) OVER (ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS revenue_max_60,
       min(revenue) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS revenue_min_90,
       max(revenue) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS revenue_max_90,
       stddev_samp(revenue) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) / nullif(avg(revenue) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) AS revenue_cv_30,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS revenue_expanding_mean
FROM base
