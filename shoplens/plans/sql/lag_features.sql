-- earlier values of the daily base series at fixed lags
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
       CAST(lag(revenue, 1) OVER w AS DOUBLE) AS revenue_lag_1,
       CAST(lag(revenue, 2) OVER w AS DOUBLE) AS revenue_lag_2,
       CAST(lag(revenue, 3) OVER w AS DOUBLE) AS revenue_lag_3,
       CAST(lag(revenue, 7) OVER w AS DOUBLE) AS revenue_lag_7,
       CAST(lag(revenue, 14) OVER w AS DOUBLE) AS revenue_lag_14,
       CAST(lag(revenue, 21) OVER w AS DOUBLE) AS revenue_lag_21,
       CAST(lag(revenue, 28) OVER w AS DOUBLE) AS revenue_lag_28,
       CAST(lag(revenue, 30) OVER w AS DOUBLE) AS revenue_lag_30,
       CAST(lag(revenue, 60) OVER w AS DOUBLE) AS revenue_lag_60,
       CAST(lag(revenue, 90) OVER w AS DOUBLE) AS revenue_lag_90,
       CAST(lag(revenue, 365) OVER w AS DOUBLE) AS revenue_lag_365,
       CAST(lag(n_orders, 1) OVER w AS DOUBLE) AS n_orders_lag_1,
       CAST(lag(n_orders, 2) OVER w AS DOUBLE) AS n_orders_lag_2,
       CAST(lag(n_orders, 3) OVER w AS DOUBLE) AS n_orders_lag_3,
       CAST(lag(n_orders, 7) OVER w AS DOUBLE) AS n_orders_lag_7,
       CAST(lag(n_orders, 14) OVER w AS DOUBLE) AS n_orders_lag_14,
       CAST(lag(n_orders, 21) OVER w AS DOUBLE) AS n_orders_lag_21,
       CAST(lag(n_orders, 28) OVER w AS DOUBLE) AS n_orders_lag_28,
       CAST(lag(n_orders, 30) OVER w AS DOUBLE) AS n_orders_lag_30,
       CAST(lag(n_orders, 60) OVER w AS DOUBLE) AS n_orders_lag_60,
       CAST(lag(n_orders, 90) OVER w AS DOUBLE) AS n_orders_lag_90,
       CAST(lag(n_orders, 365) OVER w AS DOUBLE) AS n_orders_lag_365,
       CAST(lag(units, 1) OVER w AS DOUBLE) AS units_lag_1,
       CAST(lag(units, 2) OVER w AS DOUBLE) AS units_lag_2,
       CAST(lag(units, 3) OVER w AS DOUBLE) AS units_lag_3,
       CAST(lag(units, 7) OVER w AS DOUBLE) AS units_lag_7,
       CAST(lag(units, 14) OVER w AS DOUBLE) AS units_lag_14,
       CAST(lag(units, 21) OVER w AS DOUBLE) AS units_lag_21,
       CAST(lag(units, 28) OVER w AS DOUBLE) AS units_lag_28,
       CAST(lag(units, 30) OVER w AS DOUBLE) AS units_lag_30,
       CAST(lag(units, 60) OVER w AS DOUBLE) AS units_lag_60,
       CAST(lag(units, 90) OVER w AS DOUBLE) AS units_lag_90,
       CAST(lag(units, 365) OVER w AS DOUBLE) AS units_lag_365,
       CAST(lag(aov, 1) OVER w AS DOUBLE) AS aov_lag_1,
       CAST(lag(aov, 2) OVER w AS DOUBLE) AS aov_lag_2,
       CAST(lag(aov, 3) OVER w AS DOUBLE) AS aov_lag_3,
       CAST(lag(aov, 7) OVER w AS DOUBLE) AS aov_lag_7,
       CAST(lag(aov, 14) OVER w AS DOUBLE) AS aov_lag_14,
       CAST(lag(aov, 21) OVER w AS DOUBLE) AS aov_lag_21,
       CAST(lag(aov, 28) OVER w AS DOUBLE) AS aov_lag_28,
       CAST(lag(aov, 30) OVER w AS DOUBLE) AS aov_lag_30,
       CAST(lag(aov, 60) OVER w AS DOUBLE) AS aov_lag_60,
       CAST(lag(aov, 90) OVER w AS DOUBLE) AS aov_lag_90,
       CAST(lag(aov, 365) OVER w AS DOUBLE) AS aov_lag_365,
       CAST(lag(revenue, 7) OVER w AS DOUBLE) AS revenue_last_week,
       CAST(lag(revenue, 30) OVER w AS DOUBLE) AS revenue_last_month,
       CAST(lag(revenue, 365) OVER w AS DOUBLE) AS revenue_last_year
FROM base WINDOW w AS (ORDER BY date)
